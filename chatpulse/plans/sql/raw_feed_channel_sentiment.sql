WITH lex AS (
    SELECT DISTINCT lower(trim(term)) AS term, task, label, weight, rank FROM lexicon WHERE trim(term) <> ''
),
items AS (
    SELECT message_id, message, feed_channel FROM chat_raw
    WHERE message_type IN ('text_message', 'paid_message') AND message_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY landed_at, message NULLS FIRST, feed_channel NULLS FIRST) = 1
), texts AS (SELECT DISTINCT message AS texto FROM items WHERE message IS NOT NULL AND message <> ''),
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
),
labelled_items AS (
    SELECT i.feed_channel,
           CASE WHEN i.message IS NULL OR i.message = '' THEN 'unknown' ELSE CASE c.label WHEN 'anger' THEN 'enojo' WHEN 'joy' THEN 'alegría' WHEN 'sadness' THEN 'tristeza'
                 WHEN 'fear' THEN 'miedo' WHEN 'disgust' THEN 'desagrado' WHEN 'surprise' THEN 'sorpresa'
                 WHEN 'ironic' THEN 'irónico' WHEN 'POS' THEN 'positivo' WHEN 'NEG' THEN 'negativo'
                 WHEN 'NEU' THEN 'neutral' END END AS sentimiento
    FROM items i LEFT JOIN cascade c ON c.texto = i.message
)
SELECT feed_channel, sentimiento, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feed_channel) AS share
FROM labelled_items GROUP BY feed_channel, sentimiento
