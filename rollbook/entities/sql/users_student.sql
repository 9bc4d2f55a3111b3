-- uses: blank_users, student_email, student_roles, student_grades, user_identifiers
SELECT u.* EXCLUDE (usi, person_type) REPLACE (
           coalesce(e.email, '') AS username,
           list_concat([{type: 'studentUniqueId', identifier: identifier}], coalesce(i.ids, []))
               AS userIds,
           'student' AS role,
           r.roles AS roles,
           e.email AS email,
           [g.grade_level] AS grades,
           to_json({source: {resource: 'students', naturalKey: {studentUniqueId: identifier}}
                   })::VARCHAR AS metadata)
FROM blank_users u
LEFT JOIN student_email e ON e.usi = u.usi
LEFT JOIN student_roles r ON r.usi = u.usi
LEFT JOIN student_grades g ON g.usi = u.usi
LEFT JOIN user_identifiers i ON i.usi = u.usi
WHERE u.person_type = 'student'
