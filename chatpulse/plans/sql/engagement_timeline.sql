SELECT nombre_canal, date_trunc('hour', event_time) AS bucket_start, count(*) AS messages,
       count(DISTINCT autor_id) AS authors,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT autor_id), 0) AS per_author
FROM store GROUP BY ALL
