SELECT CAST(timezone('UTC', replied_at) AS DATE) AS reply_date, count(*) AS replies,
       count(*) FILTER (WHERE http_status = 200) AS ok,
       count(*) FILTER (WHERE http_status BETWEEN 400 AND 499) AS client_err,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_err,
       count(*) FILTER (WHERE http_status IS NULL) AS transport,
       CAST(list_sort(list(latency_ms))[CAST(ceil(0.95 * count(*)) AS BIGINT)] AS INTEGER) AS p95_latency
FROM model_replies GROUP BY 1
