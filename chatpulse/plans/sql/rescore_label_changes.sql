WITH latest AS (
    SELECT message_id, sentimiento FROM (SELECT DISTINCT * FROM rescored)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY scored_at DESC, sentimiento DESC) = 1
)
SELECT s.nombre_canal, s.sentimiento AS old, l.sentimiento AS new, count(*) AS n
FROM store s JOIN latest l USING (message_id) GROUP BY ALL
