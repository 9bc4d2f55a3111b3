-- uses: refresh_full, named_sections, named_people, known_schools, seats
WITH implied (entity, expected) AS (
    SELECT 'academicSessions',
           count(DISTINCT (school_id, session_name)) + count(DISTINCT school_year)
    FROM school_sessions
    UNION ALL SELECT 'classes', count(DISTINCT class_id) FROM named_sections
    UNION ALL SELECT 'courses', count(DISTINCT (district_id, course_code))
    FROM course_offerings JOIN known_schools USING (school_id)
    WHERE course_code IN (SELECT course_code FROM course_catalog)
    UNION ALL SELECT 'demographics', count(*) FROM people WHERE person_type = 'student'
    UNION ALL SELECT 'enrollments', count(DISTINCT (person_type, enrollment_id)) FROM seats
    UNION ALL SELECT 'orgs', count(*)
    FROM education_orgs WHERE org_type IN ('school', 'district', 'state')
    UNION ALL SELECT 'users', count(*) FROM named_people
)
SELECT entity, expected, id_count AS actual, expected = id_count AS ok
FROM implied JOIN refresh_full USING (entity)
