SELECT nombre_canal, sentimiento, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY nombre_canal) AS share
FROM store GROUP BY nombre_canal, sentimiento
