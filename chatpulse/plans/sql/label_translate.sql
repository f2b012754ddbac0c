WITH raw AS (
    SELECT DISTINCT json_extract_string(body, '$.sentimiento') AS raw_label FROM model_replies
    WHERE http_status = 200 AND CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
                                        THEN json_type(body, '$.sentimiento') = 'VARCHAR' END
)
SELECT raw_label,
       CASE WHEN contains(lower(raw_label), 'anger') THEN 'enojo' WHEN contains(lower(raw_label), 'joy') THEN 'alegría'
            WHEN contains(lower(raw_label), 'sadness') THEN 'tristeza' WHEN contains(lower(raw_label), 'fear') THEN 'miedo'
            WHEN contains(lower(raw_label), 'disgust') THEN 'desagrado' WHEN contains(lower(raw_label), 'surprise') THEN 'sorpresa'
            WHEN contains(lower(raw_label), 'neutral') THEN 'neutral' WHEN contains(lower(raw_label), 'ironic') THEN 'irónico'
            ELSE 'desconocido' END AS literal,
       CASE WHEN contains(lower(raw_label), 'pos') THEN 'positivo' WHEN contains(lower(raw_label), 'neg') THEN 'negativo'
            WHEN contains(lower(raw_label), 'neu') THEN 'neutral'
            WHEN contains(lower(raw_label), 'anger') THEN 'enojo' WHEN contains(lower(raw_label), 'joy') THEN 'alegría'
            WHEN contains(lower(raw_label), 'sadness') THEN 'tristeza' WHEN contains(lower(raw_label), 'fear') THEN 'miedo'
            WHEN contains(lower(raw_label), 'disgust') THEN 'desagrado' WHEN contains(lower(raw_label), 'surprise') THEN 'sorpresa'
            WHEN contains(lower(raw_label), 'neutral') THEN 'neutral' WHEN contains(lower(raw_label), 'not ironic') THEN 'desconocido'
            WHEN contains(lower(raw_label), 'ironic') THEN 'irónico'
            ELSE 'desconocido' END AS corrected
FROM raw
