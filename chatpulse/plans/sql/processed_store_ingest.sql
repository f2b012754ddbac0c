-- Every processed record that is a JSON object with a sentimiento key and an integer
-- timestamp, one row per record (no merging).
SELECT topic_partition, topic_offset,
       CASE WHEN json_type(value, '$.message_id') = 'VARCHAR' THEN json_extract_string(value, '$.message_id') END AS message_id,
       CASE WHEN json_type(value, '$.texto') = 'VARCHAR' THEN json_extract_string(value, '$.texto') END AS texto,
       CASE WHEN json_type(value, '$.autor') = 'VARCHAR' THEN json_extract_string(value, '$.autor') END AS autor,
       CASE WHEN json_type(value, '$.autor_id') = 'VARCHAR' THEN json_extract_string(value, '$.autor_id') END AS autor_id,
       CASE WHEN json_type(value, '$.nombre_canal') = 'VARCHAR' THEN json_extract_string(value, '$.nombre_canal') END AS nombre_canal,
       make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000) AS event_time,
       CAST(make_timestamp(CAST(json_extract(value, '$.timestamp') AS BIGINT) * 1000) AS DATE) AS event_date,
       json_extract_string(value, '$.sentimiento') AS sentimiento,
       CASE WHEN json_extract_string(value, '$.sentimiento') = 'unknown' THEN 'degraded' ELSE 'ok' END AS status,
       json_extract_string(value, '$.error') AS error
FROM processed_feed
WHERE CASE WHEN json_valid(value) AND CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT'
           THEN json_exists(value, '$.sentimiento') AND json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT') END
