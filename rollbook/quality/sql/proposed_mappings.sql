-- uses: crosswalk_drift
WITH adopted AS (
    SELECT namespace, code_value, mapped_namespace, posted_value AS mapped_value
    FROM crosswalk_drift
    WHERE verdict IN ('only_posted', 'differs')
)
FROM adopted
UNION ALL
FROM descriptor_mappings ANTI JOIN adopted USING (namespace, code_value, mapped_namespace)
