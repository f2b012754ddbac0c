WITH counts AS (
    SELECT nombre_canal, autor_id, count(*) AS messages FROM store
    WHERE event_time >= TIMESTAMP '2026-03-09 00:00:00' AND event_time < TIMESTAMP '2026-03-16 00:00:00'
      AND autor_id IS NOT NULL AND nombre_canal IS NOT NULL
    GROUP BY ALL
)
SELECT nombre_canal, CAST(row_number() OVER (PARTITION BY nombre_canal ORDER BY messages DESC, autor_id ASC) AS INTEGER) AS rank,
       autor_id, messages
FROM counts QUALIFY rank <= 10
