SELECT nombre_canal, bucket, CAST((bucket - 1) * 10 AS INTEGER) AS lo,
       CAST(CASE WHEN bucket <= 20 THEN (bucket - 1) * 10 + 10 END AS INTEGER) AS hi, count(*) AS n
FROM (SELECT nombre_canal,
             CAST(CASE WHEN length(texto) >= 200 THEN 21 ELSE floor(length(texto) / 10) + 1 END AS INTEGER) AS bucket
      FROM store WHERE texto IS NOT NULL)
GROUP BY ALL
