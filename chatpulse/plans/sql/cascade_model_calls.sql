WITH lex AS (
    SELECT DISTINCT lower(trim(term)) AS term, task, label, weight, rank FROM lexicon WHERE trim(term) <> ''
), texts AS (SELECT DISTINCT texto FROM annotations WHERE texto IS NOT NULL AND texto <> ''),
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
SELECT 'emotion' AS model, count(*) AS texts, count(*) FILTER (WHERE stage = 'emotion') AS decided FROM cascade
UNION ALL SELECT 'irony', count(*) FILTER (WHERE stage <> 'emotion'), count(*) FILTER (WHERE stage = 'irony') FROM cascade
UNION ALL SELECT 'polarity', count(*) FILTER (WHERE stage = 'polarity'), count(*) FILTER (WHERE stage = 'polarity') FROM cascade
