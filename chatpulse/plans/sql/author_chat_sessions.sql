WITH ordered AS (
    SELECT autor_id, nombre_canal, event_time,
           CASE WHEN event_time - lag(event_time) OVER (PARTITION BY autor_id ORDER BY event_time) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM store WHERE autor_id IS NOT NULL
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY autor_id ORDER BY event_time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM ordered
)
SELECT autor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS messages,
       count(DISTINCT nombre_canal) AS channels
FROM numbered GROUP BY autor_id, session
