-- The most active author's messages of 16 March 2026 in the merged store.
SELECT message_id, autor_id, event_time, nombre_canal, texto, sentimiento, status FROM store
WHERE event_date = DATE '2026-03-16' AND autor_id = (
    SELECT autor_id FROM store WHERE event_date = DATE '2026-03-16' AND autor_id IS NOT NULL
    GROUP BY autor_id ORDER BY count(*) DESC, autor_id LIMIT 1)
