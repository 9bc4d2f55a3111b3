-- uses: logged_writes
SELECT *,
       payload ->> 'namespace' AS namespace,
       payload ->> 'value' AS code_value,
       payload ->> 'mappedNamespace' AS mapped_namespace,
       payload ->> 'mappedValue' AS mapped_value,
       CASE WHEN payload IS NULL THEN 'malformed'
            WHEN json_type(payload,
                           ['$.namespace', '$.value', '$.mappedNamespace', '$.mappedValue'])
                     IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
                 OR '' IN (namespace, code_value, mapped_namespace, mapped_value) THEN 'bad_field'
            WHEN mapped_value = '?' THEN 'placeholder'
       END AS reason
FROM logged_writes
WHERE resource_name = 'descriptorMappings'
