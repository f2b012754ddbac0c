WITH fresh AS (
    SELECT DISTINCT * FROM rescored
), days AS (
    SELECT DISTINCT CAST(make_timestamp(event_ms * 1000) AS DATE) AS d FROM fresh
)
SELECT message_id, autor_id, nombre_canal, event_time, event_date, sentimiento, status, error, 'stream' AS origin
FROM store WHERE event_date NOT IN (SELECT d FROM days)
UNION ALL
SELECT message_id, autor_id, nombre_canal, make_timestamp(event_ms * 1000) AS event_time,
       CAST(make_timestamp(event_ms * 1000) AS DATE) AS event_date, sentimiento,
       CASE WHEN sentimiento = 'unknown' THEN 'degraded' ELSE 'ok' END AS status, error, 'backfill' AS origin
FROM fresh
