SELECT nombre_canal, count(*) AS messages, count(DISTINCT autor_id) AS authors,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM store GROUP BY nombre_canal
