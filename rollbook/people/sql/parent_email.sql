SELECT DISTINCT usi, email_address AS email
FROM person_records
WHERE kind = 'contactEmail' AND is_primary AND NOT do_not_publish AND email_address IS NOT NULL
