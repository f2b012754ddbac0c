WITH per_minute AS (
    SELECT nombre_canal, date_trunc('minute', event_time) AS minute, count(*) AS messages FROM store GROUP BY ALL
)
SELECT nombre_canal, first(minute ORDER BY messages DESC, minute ASC) AS peak_minute,
       max(messages) AS messages
FROM per_minute GROUP BY nombre_canal
