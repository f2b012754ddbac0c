WITH pairs AS (
    SELECT DISTINCT nombre_canal, autor_id, event_date FROM store WHERE autor_id IS NOT NULL AND nombre_canal IS NOT NULL
), firsts AS (
    SELECT nombre_canal, autor_id, min(event_date) AS first_date FROM pairs GROUP BY ALL
)
SELECT p.nombre_canal, p.event_date, count(*) AS authors,
       count(*) FILTER (WHERE p.event_date = f.first_date) AS new_authors,
       count(*) - count(*) FILTER (WHERE p.event_date = f.first_date) AS returning
FROM pairs p JOIN firsts f USING (nombre_canal, autor_id)
GROUP BY ALL
