-- uses: descriptor_payloads
-- Any unused id will do for a new code, so the job's ids may differ from these.
SELECT *, 'stored' AS origin FROM descriptors
UNION ALL
SELECT (SELECT max(descriptor_id) FROM descriptors) + (1::BIGINT << 60) + call_id,
       namespace, code_value, short_description, description, 'inserted'
FROM descriptor_payloads
ANTI JOIN descriptors USING (namespace, code_value)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY namespace, code_value ORDER BY sent_at, call_id) = 1
