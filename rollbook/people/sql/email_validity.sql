SELECT usi, kind, email_address AS email,
       regexp_full_match(email_address,
           '[a-zA-Z0-9_.-]+[+]?[a-zA-Z0-9.-]*@[a-zA-Z0-9.-]+[.][a-zA-Z0-9]{2,9}') AS is_valid
FROM person_records
WHERE kind IN ('staffEmail', 'staffOffice')
