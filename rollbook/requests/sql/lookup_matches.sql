-- uses: logged_reads, collection_names, collection_ids
-- A lookup may return any matching row, so its document is left out here.
SELECT call_id, resource_name, resource_id,
       if(count(sourcedId) > 0, 200, 404) AS http_status,
       count(sourcedId) AS matches,
       max(dateLastModified) AS last_modified
FROM logged_reads
LEFT JOIN collection_ids ON collection = resource_name AND sourcedId = resource_id
WHERE resource_id IS NOT NULL AND resource_name IN (SELECT collection FROM collection_names)
GROUP BY call_id, resource_name, resource_id
