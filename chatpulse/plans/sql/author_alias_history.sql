WITH names AS (
    SELECT autor_id, autor, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS messages
    FROM store WHERE autor_id IS NOT NULL AND autor IS NOT NULL GROUP BY ALL
)
SELECT * FROM names QUALIFY count(*) OVER (PARTITION BY autor_id) >= 2
