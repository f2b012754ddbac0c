WITH copies AS (
    SELECT message, author, message_id, timestamp, message_type, feed_channel, landed_at, count(*) AS k
    FROM chat_raw GROUP BY ALL
)
SELECT feed_channel, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, sum(k) AS items, sum(k - 1) AS repeated,
       coalesce(sum(k) FILTER (WHERE message IS NULL), 0) AS no_text,
       coalesce(sum(k) FILTER (WHERE author IS NULL OR author.id IS NULL), 0) AS no_author,
       coalesce(sum(k) FILTER (WHERE timestamp IS NULL), 0) AS no_time,
       coalesce(sum(k) FILTER (WHERE epoch_us(landed_at) > timestamp + 600000000), 0) AS late
FROM copies GROUP BY ALL
