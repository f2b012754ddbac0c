SELECT s.message_id, s.nombre_canal, c.channel_name IS NOT NULL AS found,
       coalesce(c.display_name, s.nombre_canal) AS display_name, coalesce(c.category, 'otros') AS category,
       c.country
FROM store s LEFT JOIN channels c ON c.channel_name = s.nombre_canal
