-- uses: mapping_payloads
SELECT DISTINCT *, 'stored' AS origin FROM descriptor_mappings
UNION ALL
SELECT namespace, code_value, mapped_namespace, first(mapped_value ORDER BY sent_at, call_id),
       'inserted'
FROM mapping_payloads
ANTI JOIN descriptor_mappings USING (namespace, code_value, mapped_namespace)
WHERE reason IS NULL
GROUP BY namespace, code_value, mapped_namespace
