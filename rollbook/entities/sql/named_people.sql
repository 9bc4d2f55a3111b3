SELECT *,
       md5(CASE person_type WHEN 'student' THEN 'STU-' WHEN 'staff' THEN 'STA-' ELSE 'PAR-' END
           || unique_id) AS user_id
FROM people
WHERE person_type IN ('student', 'staff', 'contact')
