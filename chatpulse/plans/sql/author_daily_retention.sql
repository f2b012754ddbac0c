WITH days AS (SELECT DISTINCT autor_id, event_date FROM store WHERE autor_id IS NOT NULL)
SELECT d.event_date, count(*) AS active,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM days e WHERE e.autor_id = d.autor_id
                                      AND e.event_date > d.event_date AND e.event_date <= d.event_date + 7)) AS returned,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM days e WHERE e.autor_id = d.autor_id
                                      AND e.event_date > d.event_date AND e.event_date <= d.event_date + 7))
           / count(*) AS rate
FROM days d GROUP BY d.event_date
