SELECT window_start, resource_name, count(*) AS calls,
       count(*) FILTER (http_method = 'DELETE') AS deletes,
       count(*) FILTER (logged_at >= window_start + INTERVAL 15 MINUTE) AS late_calls
FROM (SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start FROM api_calls)
WHERE http_method IN ('POST', 'DELETE')
GROUP BY window_start, resource_name
