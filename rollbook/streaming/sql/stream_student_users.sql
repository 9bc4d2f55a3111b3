-- uses: named_people, student_email, student_roles, student_grades
SELECT user_id AS sourcedId, email, latest_school_id, coalesce(levels, []) AS grades
FROM named_people
LEFT JOIN student_email USING (usi)
LEFT JOIN student_roles USING (usi)
LEFT JOIN (
    SELECT usi, list(grade_level ORDER BY school_year NULLS FIRST) AS levels
    FROM student_grades GROUP BY usi
) USING (usi)
WHERE person_type = 'student'
