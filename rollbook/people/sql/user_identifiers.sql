SELECT usi, person_type, if(person_type = 'student', org_id, NULL) AS org_id,
       list({type: code_value, identifier: identification_code}
            ORDER BY code_value, identification_code NULLS FIRST) AS ids
FROM person_records
JOIN people USING (usi)
JOIN descriptors USING (descriptor_id)
WHERE person_type IN ('student', 'staff') AND kind = person_type || 'IdCode'
GROUP BY 1, 2, 3
