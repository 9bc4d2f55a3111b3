-- uses: logged_reads, collection_names, collection_ids
WITH ordered AS (
    SELECT collection, sourcedId, false AS descending,
           row_number() OVER (PARTITION BY collection ORDER BY sourcedId) AS place
    FROM collection_ids
    UNION ALL
    SELECT collection, sourcedId, true,
           row_number() OVER (PARTITION BY collection ORDER BY sourcedId DESC)
    FROM collection_ids
), sizes AS (
    SELECT collection, count(sourcedId) AS total_count
    FROM collection_names LEFT JOIN collection_ids USING (collection)
    GROUP BY collection
), pages AS (
    SELECT call_id, collection, total_count,
           coalesce(lower(q_order_by) = 'desc', false) AS descending,
           coalesce(try_cast(q_offset AS BIGINT), 0) + 1 AS first_place,
           least(first_place + coalesce(try_cast(q_limit AS BIGINT), 100) - 1, total_count)
               AS last_place,
           greatest(last_place - first_place + 1, 0) AS row_count
    FROM logged_reads JOIN sizes ON collection = resource_name
    WHERE resource_id IS NULL AND q_filter IS NULL AND q_sort IS NULL
      AND regexp_full_match(coalesce(q_limit, '0'), '[0-9]{1,9}')
      AND regexp_full_match(coalesce(q_offset, '0'), '[0-9]{1,9}')
)
SELECT call_id, p.collection AS resource_name, total_count, row_count,
       if(row_count > 0, a.sourcedId, NULL) AS first_id,
       if(row_count > 0, z.sourcedId, NULL) AS last_id
FROM pages p
LEFT JOIN ordered a
    ON a.collection = p.collection AND a.descending = p.descending AND a.place = first_place
LEFT JOIN ordered z
    ON z.collection = p.collection AND z.descending = p.descending AND z.place = last_place
