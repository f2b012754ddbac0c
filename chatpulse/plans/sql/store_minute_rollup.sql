SELECT date_trunc('minute', event_time) AS minute, nombre_canal, sentimiento, count(*) AS n,
       sum(coalesce(length(texto), 0)) AS chars, count(DISTINCT autor_id) AS authors
FROM store GROUP BY ALL
