WITH classified AS (
    SELECT CASE WHEN coalesce(CASE WHEN json_valid(value) THEN json_type(value) END, '') <> 'OBJECT' THEN 'unparsed'
                WHEN NOT json_exists(value, '$.sentimiento') THEN 'dead_letter'
                WHEN json_extract_string(value, '$.sentimiento') = 'unknown' THEN 'degraded'
                ELSE 'ok' END AS status,
           CASE WHEN CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
                THEN CASE WHEN json_type(value, '$.error') = 'VARCHAR' THEN json_extract_string(value, '$.error') END END AS err
    FROM processed_feed
)
SELECT status,
       CASE WHEN starts_with(err, 'Error de conexión:') THEN 'Error de conexión:'
            WHEN starts_with(err, 'Error:') THEN 'Error:' ELSE err END AS error_class,
       count(*) AS n
FROM classified GROUP BY ALL
