SELECT descriptor_id, code_value, mapped_namespace AS target, mapped_value AS value
FROM descriptors
JOIN descriptor_mappings USING (namespace, code_value)
