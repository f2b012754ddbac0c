WITH toks AS (
    SELECT nombre_canal, unnest(list_distinct(regexp_extract_all(lower(texto), '\p{L}+'))) AS token
    FROM store WHERE texto IS NOT NULL
), counts AS (
    SELECT nombre_canal, token, count(*) AS messages FROM toks GROUP BY ALL
)
SELECT nombre_canal, CAST(row_number() OVER (PARTITION BY nombre_canal ORDER BY messages DESC, token ASC) AS INTEGER) AS rank,
       token, messages
FROM counts
QUALIFY rank <= 20
