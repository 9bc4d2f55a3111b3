SELECT usi, code_value AS email_type, email_address AS email
FROM person_records
JOIN descriptors USING (descriptor_id)
WHERE kind = 'studentEmail'
QUALIFY do_not_publish IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY usi
    ORDER BY code_value <> 'Home/Personal', code_value, email_address NULLS LAST,
             do_not_publish IS NOT TRUE)
