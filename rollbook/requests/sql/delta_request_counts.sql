-- uses: logged_reads, collection_names, collection_ids
WITH deltas AS (
    SELECT call_id, resource_name, contains(q_filter, '>=') AS inclusive,
           regexp_extract(q_filter, '^dateLastModified>=?''(.*)''$', 1) AS text,
           try_cast(text AS TIMESTAMP) AS since
    FROM logged_reads
    WHERE resource_id IS NULL AND resource_name IN (SELECT collection FROM collection_names)
)
SELECT call_id, resource_name, since, count(sourcedId) AS changed_rows
FROM deltas
LEFT JOIN collection_ids
    ON collection = resource_name
    AND dateLastModified > since - if(inclusive, INTERVAL 1 MICROSECOND, INTERVAL 0 MICROSECOND)
WHERE text IN (strftime(since, '%Y-%m-%d'), strftime(since, '%Y-%m-%dT%H:%M:%SZ'))
GROUP BY call_id, resource_name, since
