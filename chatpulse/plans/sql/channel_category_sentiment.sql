WITH counts AS (
    SELECT coalesce(c.category, 'otros') AS category, s.sentimiento, count(*) AS n
    FROM store s LEFT JOIN channels c ON c.channel_name = s.nombre_canal
    GROUP BY ALL
)
SELECT category, sentimiento, n, n / sum(n) OVER (PARTITION BY category) AS share FROM counts
