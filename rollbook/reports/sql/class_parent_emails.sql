-- uses: seats, named_people
SELECT class_id, parent.user_id AS parent_id, mail.email_address AS email,
       count(DISTINCT s.usi) AS children
FROM seats s
JOIN person_records tie ON tie.kind = 'contactStudent' AND tie.student_usi = s.usi
JOIN named_people parent ON parent.usi = tie.usi AND parent.person_type = 'contact'
JOIN person_records mail ON mail.kind = 'contactEmail' AND mail.usi = parent.usi
WHERE s.person_type = 'student' AND s.school_year = 2025
  AND (begin_date > DATE '2025-02-03' OR end_date <= DATE '2025-02-03') IS NOT TRUE
  AND mail.is_primary AND NOT mail.do_not_publish AND mail.email_address IS NOT NULL
GROUP BY ALL
