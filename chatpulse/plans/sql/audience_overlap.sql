WITH members AS (
    SELECT DISTINCT nombre_canal AS ch, autor_id FROM store WHERE nombre_canal IS NOT NULL AND autor_id IS NOT NULL
), sizes AS (
    SELECT nombre_canal AS ch, count(DISTINCT autor_id) AS size FROM store WHERE nombre_canal IS NOT NULL GROUP BY 1
), shared AS (
    SELECT a.ch AS channel_a, b.ch AS channel_b, count(*) AS inter_n
    FROM members a JOIN members b ON a.autor_id = b.autor_id AND a.ch < b.ch GROUP BY ALL
)
SELECT a.ch AS channel_a, b.ch AS channel_b,
       a.size + b.size - coalesce(s.inter_n, 0) AS union_n, coalesce(s.inter_n, 0) AS inter_n,
       a.size - coalesce(s.inter_n, 0) AS a_only, b.size - coalesce(s.inter_n, 0) AS b_only
FROM sizes a JOIN sizes b ON a.ch < b.ch
LEFT JOIN shared s ON s.channel_a = a.ch AND s.channel_b = b.ch
