SELECT CASE WHEN grouping(sentimiento) = 1 THEN 'total'
            WHEN grouping(nombre_canal) = 1 THEN 'label'
            WHEN grouping(event_date) = 1 THEN 'channel_label'
            ELSE 'channel_date_label' END AS level,
       nombre_canal, event_date, sentimiento, count(*) AS n
FROM store
GROUP BY GROUPING SETS ((nombre_canal, event_date, sentimiento), (nombre_canal, sentimiento), (sentimiento), ())
