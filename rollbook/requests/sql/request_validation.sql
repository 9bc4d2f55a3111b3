-- uses: logged_reads, collection_fields, request_filter_clauses
WITH bad_times AS (
    SELECT call_id
    FROM (SELECT *, try_cast(value AS TIMESTAMP) AS time FROM request_filter_clauses)
    WHERE field = 'dateLastModified'
      AND ("operator" = '~'
           OR (value IN (strftime(time, '%Y-%m-%d'), strftime(time, '%Y-%m-%dT%H:%M:%SZ')))
              IS NOT TRUE)
)
SELECT call_id, resource_name,
       CASE WHEN entity IS NULL THEN 'not_found'
            WHEN list_has_any(string_split(scopes, ' '), ['roster.readonly', if(
                entity = 'demographics', 'roster-demographics.readonly', 'roster-core.readonly')]
                ) IS NOT TRUE THEN 'forbidden'
            WHEN resource_id IS NOT NULL THEN 'ok'
            WHEN contains(q_filter, ' AND ') AND contains(q_filter, ' OR ')
                 OR call_id IN (SELECT call_id FROM request_filter_clauses WHERE NOT allowed)
                THEN 'invalid_filter_field'
            WHEN call_id IN (FROM bad_times) THEN 'invalid_filter_value'
            WHEN q_fields <> '*' AND NOT list_has_all(
                listed_fields, [trim(f, ' ') FOR f IN string_split(q_fields, ',')])
                THEN 'invalid_selection_field'
            WHEN NOT regexp_full_match(q_limit, '[0-9]{1,9}')
                 OR NOT regexp_full_match(q_offset, '[0-9]{1,9}') THEN 'invalid_paging'
            ELSE 'ok' END AS verdict
FROM logged_reads
LEFT JOIN collection_fields ON collection = resource_name
