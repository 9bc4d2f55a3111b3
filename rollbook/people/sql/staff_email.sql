SELECT usi, email_type, email
FROM (
    SELECT usi, code_value AS email_type, email_address AS email, do_not_publish IS TRUE AS withheld
    FROM person_records JOIN descriptors USING (descriptor_id)
    WHERE kind = 'staffEmail'
    UNION ALL
    SELECT usi, contact_title, email_address, false FROM person_records WHERE kind = 'staffOffice'
)
QUALIFY NOT withheld AND 1 = row_number() OVER (
    PARTITION BY usi
    ORDER BY email_type IS DISTINCT FROM 'Work', email_type NULLS LAST, email NULLS LAST,
             withheld DESC)
