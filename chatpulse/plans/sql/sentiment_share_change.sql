WITH daily AS (
    SELECT nombre_canal, event_date, sentimiento, count(*) AS n FROM store GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY nombre_canal, event_date) AS share FROM daily
), prev AS (
    SELECT nombre_canal, event_date,
           lag(event_date) OVER (PARTITION BY nombre_canal ORDER BY event_date) AS prev_date
    FROM (SELECT DISTINCT nombre_canal, event_date FROM daily)
)
SELECT s.nombre_canal, s.event_date, s.sentimiento, s.share,
       CASE WHEN p.prev_date IS NOT NULL THEN coalesce(ps.share, 0) END AS prev_share,
       s.share - CASE WHEN p.prev_date IS NOT NULL THEN coalesce(ps.share, 0) END AS delta
FROM shares s
JOIN prev p ON s.nombre_canal IS NOT DISTINCT FROM p.nombre_canal AND s.event_date = p.event_date
LEFT JOIN shares ps ON ps.nombre_canal IS NOT DISTINCT FROM s.nombre_canal AND ps.event_date = p.prev_date
                   AND ps.sentimiento = s.sentimiento
