WITH lex AS (
    SELECT DISTINCT lower(trim(term)) AS term, task, label, weight, rank FROM lexicon WHERE trim(term) <> ''
),
chosen AS (
    SELECT * FROM model_replies
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY replied_at DESC, http_status DESC NULLS LAST, body DESC NULLS LAST) = 1
), objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' AS obj FROM chosen
), parsed AS (
    SELECT message_id, texto, http_status, transport_error,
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
),
outcomes AS (
SELECT message_id, status, raw_label, texto,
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

), kept AS (
    SELECT * FROM outcomes WHERE status = 'ok' AND raw_label IS NOT NULL
), texts AS (SELECT DISTINCT texto FROM kept WHERE texto IS NOT NULL AND texto <> ''),
toks AS (
    SELECT texto, unnest(list_distinct(regexp_extract_all(lower(texto), '\p{L}+'))) AS tok FROM texts
),
emo AS (
    SELECT k.texto, first(l.label ORDER BY l.rank, l.label) AS label
    FROM toks k JOIN lex l ON l.term = k.tok AND l.task = 'emotion' GROUP BY k.texto
), iro AS (
    SELECT DISTINCT k.texto FROM toks k JOIN lex l ON l.term = k.tok AND l.task = 'irony'
), pol AS (
    SELECT k.texto, sum(l.weight) AS score FROM toks k JOIN lex l ON l.term = k.tok AND l.task = 'polarity' GROUP BY k.texto
), labelled AS (
    SELECT x.texto, coalesce(e.label, 'others') AS emotion, i.texto IS NOT NULL AS ironic,
           CAST(coalesce(p.score, 0) AS INTEGER) AS score
    FROM texts x LEFT JOIN emo e ON e.texto = x.texto LEFT JOIN iro i ON i.texto = x.texto
    LEFT JOIN pol p ON p.texto = x.texto
), cascade AS (
    SELECT texto,
           CASE WHEN emotion <> 'others' THEN emotion WHEN ironic THEN 'ironic'
                WHEN score > 0 THEN 'POS' WHEN score < 0 THEN 'NEG' ELSE 'NEU' END AS label,
           CASE WHEN emotion <> 'others' THEN 'emotion' WHEN ironic THEN 'irony' ELSE 'polarity' END AS stage
    FROM labelled
)
SELECT k.sentimiento AS endpoint,
       CASE WHEN k.texto IS NULL OR k.texto = '' THEN 'unknown' ELSE CASE c.label WHEN 'anger' THEN 'enojo' WHEN 'joy' THEN 'alegría' WHEN 'sadness' THEN 'tristeza'
                 WHEN 'fear' THEN 'miedo' WHEN 'disgust' THEN 'desagrado' WHEN 'surprise' THEN 'sorpresa'
                 WHEN 'ironic' THEN 'irónico' WHEN 'POS' THEN 'positivo' WHEN 'NEG' THEN 'negativo'
                 WHEN 'NEU' THEN 'neutral' END END AS lexicon,
       count(*) AS n
FROM kept k LEFT JOIN cascade c ON c.texto = k.texto
GROUP BY ALL
