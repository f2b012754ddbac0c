WITH counts AS (
    SELECT nombre_canal, texto, count(*) AS n FROM store
    WHERE texto IS NOT NULL AND regexp_replace(texto, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT nombre_canal, CAST(row_number() OVER (PARTITION BY nombre_canal ORDER BY n DESC, texto ASC) AS INTEGER) AS rank,
       texto, n
FROM counts
QUALIFY rank <= 5
