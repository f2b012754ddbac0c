SELECT autor_id, count(DISTINCT nombre_canal) AS channels, list_sort(list(DISTINCT nombre_canal)) AS channel_list,
       count(*) AS messages
FROM store WHERE autor_id IS NOT NULL AND nombre_canal IS NOT NULL
GROUP BY autor_id HAVING count(DISTINCT nombre_canal) >= 2
