-- uses: logged_writes
SELECT *,
       payload ->> 'namespace' AS namespace,
       payload ->> 'codeValue' AS code_value,
       payload ->> 'shortDescription' AS short_description,
       payload ->> 'description' AS description,
       CASE WHEN payload IS NULL THEN 'malformed'
            WHEN json_type(payload, ['$.namespace', '$.codeValue', '$.shortDescription'])
                     IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
                 OR '' IN (namespace, code_value, short_description) THEN 'bad_field'
       END AS reason
FROM logged_writes
WHERE resource_name = 'descriptors'
