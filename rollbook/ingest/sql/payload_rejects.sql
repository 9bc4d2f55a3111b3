-- uses: descriptor_payloads, mapping_payloads, session_payloads, association_payloads
SELECT call_id, resource_name, client_key, reason, body
FROM (FROM descriptor_payloads
      UNION ALL BY NAME FROM mapping_payloads
      UNION ALL BY NAME FROM session_payloads
      UNION ALL BY NAME FROM association_payloads)
WHERE reason IS NOT NULL
