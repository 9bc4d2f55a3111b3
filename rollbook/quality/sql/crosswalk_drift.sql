-- uses: mapping_payloads
WITH sides AS (
    SELECT namespace, code_value, mapped_namespace,
           list_sort(coalesce(list(mapped_value) FILTER (call_id IS NULL), [])) AS stored_values,
           last(mapped_value ORDER BY sent_at, call_id) FILTER (call_id IS NOT NULL) AS posted_value
    FROM (FROM descriptor_mappings
          UNION ALL BY NAME FROM mapping_payloads WHERE reason IS NULL OR reason = 'placeholder')
    GROUP BY namespace, code_value, mapped_namespace
)
SELECT *, CASE WHEN posted_value IS NULL THEN 'only_stored'
               WHEN posted_value = '?' THEN 'placeholder'
               WHEN len(stored_values) = 0 THEN 'only_posted'
               ELSE 'differs' END AS verdict
FROM sides
WHERE stored_values IS DISTINCT FROM [posted_value]
