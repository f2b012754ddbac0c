SELECT nombre_canal, window_start, count(*) AS messages
FROM (SELECT nombre_canal,
             time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
      FROM store, range(0, 4) AS r(k))
GROUP BY ALL
