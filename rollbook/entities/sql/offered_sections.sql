-- uses: named_sections, known_schools
SELECT *
FROM named_sections
JOIN course_offerings USING (school_id, school_year, session_name, local_course_code)
JOIN known_schools USING (school_id)
