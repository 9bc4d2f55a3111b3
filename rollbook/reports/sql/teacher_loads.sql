-- uses: seats
WITH members AS (
    SELECT DISTINCT usi, user_id, role, school_id, school_year,
           (school_id, school_year, session_name, local_course_code, section_identifier) AS section
    FROM seats
)
SELECT t.user_id, t.school_year,
       count(DISTINCT t.section) AS section_count,
       count(DISTINCT t.school_id) AS schools,
       count(DISTINCT s.usi) AS students,
       count(s.usi) AS seats
FROM members t
LEFT JOIN members s ON s.section = t.section AND s.role = 'student'
WHERE t.role = 'teacher'
GROUP BY t.user_id, t.school_year
