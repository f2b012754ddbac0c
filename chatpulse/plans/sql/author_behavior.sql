WITH per_label AS (
    SELECT autor_id, sentimiento, count(*) AS k FROM store WHERE autor_id IS NOT NULL GROUP BY ALL
)
SELECT t.autor_id, t.messages, t.active_days, t.channels, l.top_label
FROM (SELECT autor_id, count(*) AS messages, count(DISTINCT event_date) AS active_days,
             count(DISTINCT nombre_canal) AS channels
      FROM store WHERE autor_id IS NOT NULL GROUP BY autor_id) t
JOIN (SELECT autor_id, first(sentimiento ORDER BY k DESC, sentimiento ASC) AS top_label
      FROM per_label GROUP BY autor_id) l USING (autor_id)
