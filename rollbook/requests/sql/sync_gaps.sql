-- uses: page_request_batch, request_validation
WITH pages AS (
    SELECT *, if(lower(q_order_by) = 'desc', 'desc', 'asc') AS direction,
           coalesce(try_cast(q_offset AS BIGINT), 0) AS page_offset
    FROM page_request_batch
    JOIN logged_reads USING (call_id, resource_name)
    JOIN request_validation USING (call_id, resource_name)
    WHERE client_key IS NOT NULL
), marked AS (
    SELECT *, (sent_at <= lag(sent_at) OVER walk + INTERVAL 15 MINUTES) IS NOT TRUE AS is_first
    FROM pages
    WINDOW walk AS (PARTITION BY client_key, resource_name, direction ORDER BY sent_at, call_id)
), in_syncs AS (
    SELECT *, last_value(if(is_first, call_id, NULL) IGNORE NULLS) OVER walk AS first_call_id
    FROM marked
    WINDOW walk AS (PARTITION BY client_key, resource_name, direction ORDER BY sent_at, call_id)
), deliveries AS (
    SELECT first_call_id, unnest(range(page_offset + 1, page_offset + row_count + 1)) AS place
    FROM in_syncs WHERE verdict = 'ok'
), places AS (
    SELECT first_call_id, place, least(count(deliveries.place), 2) AS times
    FROM (SELECT first_call_id, unnest(range(min(place), max(place) + 1)) AS place
          FROM deliveries GROUP BY first_call_id)
    LEFT JOIN deliveries USING (first_call_id, place)
    GROUP BY ALL
), runs AS (
    SELECT first_call_id, times, count(*) AS size,
           {first_place: min(place), last_place: max(place)} AS run
    FROM (SELECT *, place - row_number() OVER (PARTITION BY first_call_id, times ORDER BY place) AS n
          FROM places)
    GROUP BY first_call_id, times, n
), coverage AS (
    SELECT first_call_id, sum(size) FILTER (times > 0)::BIGINT AS delivered,
           list(run ORDER BY run) FILTER (times = 0) AS skipped,
           list(run ORDER BY run) FILTER (times = 2) AS repeated
    FROM runs GROUP BY first_call_id
)
SELECT first_call_id, client_key, resource_name, direction, min(sent_at) AS started_at,
       count(*) AS calls, count(*) FILTER (verdict <> 'ok') AS refused_calls,
       coalesce(delivered, 0) AS delivered_rows, coalesce(delivered, 0) = total_count AS complete,
       coalesce(skipped, []) AS skipped, coalesce(repeated, []) AS repeated
FROM in_syncs LEFT JOIN coverage USING (first_call_id)
GROUP BY ALL
