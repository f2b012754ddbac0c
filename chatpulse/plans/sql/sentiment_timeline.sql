SELECT date_trunc('hour', event_time) AS bucket_start, nombre_canal, sentimiento, count(*) AS n
FROM store GROUP BY ALL
