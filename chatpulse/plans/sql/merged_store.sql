-- The merged store: processed records that are JSON objects with a sentimiento key and an
-- integer timestamp (milliseconds), one row per non-null message_id, latest publish wins.
WITH store_rows AS (
    SELECT topic_partition, topic_offset, publish_time,
           CASE WHEN json_type(value, '$.message_id') = 'VARCHAR' THEN json_extract_string(value, '$.message_id') END AS message_id,
           CASE WHEN json_type(value, '$.texto') = 'VARCHAR' THEN json_extract_string(value, '$.texto') END AS texto,
           CASE WHEN json_type(value, '$.autor') = 'VARCHAR' THEN json_extract_string(value, '$.autor') END AS autor,
           CASE WHEN json_type(value, '$.autor_id') = 'VARCHAR' THEN json_extract_string(value, '$.autor_id') END AS autor_id,
           CASE WHEN json_type(value, '$.nombre_canal') = 'VARCHAR' THEN json_extract_string(value, '$.nombre_canal') END AS nombre_canal,
           make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000) AS event_time,
           json_extract_string(value, '$.sentimiento') AS sentimiento,
           json_extract_string(value, '$.error') AS error
    FROM processed_feed
    WHERE CASE WHEN json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
               THEN json_exists(value, '$.sentimiento') AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') END
)
SELECT message_id, texto, autor, autor_id, nombre_canal, event_time, CAST(event_time AS DATE) AS event_date,
       sentimiento, CASE WHEN sentimiento = 'unknown' THEN 'degraded' ELSE 'ok' END AS status, error
FROM store_rows
WHERE message_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time DESC, topic_partition DESC, topic_offset DESC) = 1
