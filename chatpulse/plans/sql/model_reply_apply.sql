WITH chosen AS (
    SELECT * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY replied_at DESC, http_status DESC NULLS LAST, body DESC NULLS LAST) = 1
), objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS obj FROM chosen
), parsed AS (
    SELECT message_id, http_status, transport_error,
           coalesce(obj, false) AS is_object,
           coalesce(CASE WHEN obj THEN json_exists(body, '$.sentimiento') END, false) AS has_label,
           CASE WHEN obj AND CASE WHEN obj THEN json_type(body, '$.sentimiento') END = 'VARCHAR'
                THEN json_extract_string(body, '$.sentimiento') END AS raw_label
    FROM objects
), decided AS (
    SELECT *, CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'degraded'
                   WHEN NOT is_object THEN 'dead_letter'
                   WHEN NOT has_label THEN 'ok'
                   WHEN raw_label IS NULL THEN 'dead_letter'
                   ELSE 'ok' END AS status,
           lower(raw_label) AS low
    FROM parsed
)
SELECT message_id, status,
       CASE WHEN status = 'degraded' THEN 'unknown'
            WHEN status = 'dead_letter' THEN NULL
            WHEN NOT has_label THEN 'desconocido'
            WHEN contains(low, 'pos') THEN 'positivo' WHEN contains(low, 'neg') THEN 'negativo'
            WHEN contains(low, 'neu') THEN 'neutral' WHEN contains(low, 'anger') THEN 'enojo'
            WHEN contains(low, 'joy') THEN 'alegría' WHEN contains(low, 'sadness') THEN 'tristeza'
            WHEN contains(low, 'fear') THEN 'miedo' WHEN contains(low, 'disgust') THEN 'desagrado'
            WHEN contains(low, 'surprise') THEN 'sorpresa' WHEN contains(low, 'neutral') THEN 'neutral'
            WHEN contains(low, 'not ironic') THEN 'desconocido' WHEN contains(low, 'ironic') THEN 'irónico'
            ELSE 'desconocido' END AS sentimiento,
       CASE WHEN http_status IS NULL THEN 'Error de conexión: ' || coalesce(transport_error, '')
            WHEN http_status <> 200 THEN 'HTTP error: ' || CAST(http_status AS VARCHAR)
            WHEN NOT is_object THEN 'Error: reply body is not a JSON object'
            WHEN has_label AND raw_label IS NULL THEN 'Error: ''sentimiento'' is not a string' END AS error
FROM decided
