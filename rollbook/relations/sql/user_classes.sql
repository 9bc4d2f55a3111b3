-- uses: offered_sections, seats
SELECT user_id, school_year, role, count(DISTINCT school_id) AS schools,
       list_sort(list(DISTINCT class_id)) AS class_ids
FROM seats
SEMI JOIN offered_sections
    USING (school_id, school_year, session_name, local_course_code, section_identifier)
GROUP BY user_id, school_year, role
