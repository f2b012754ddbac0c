SELECT nombre_canal, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS messages,
       count(*) / (SELECT count(DISTINCT event_date) FROM store) AS per_day
FROM store GROUP BY ALL
