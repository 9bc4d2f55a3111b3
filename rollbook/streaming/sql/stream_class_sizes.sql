SELECT md5(lower(concat_ws('-', local_course_code, school_id, section_identifier, session_name)))
           AS class_id,
       school_year,
       count(DISTINCT usi) FILTER (person_type = 'student') AS students,
       count(DISTINCT usi) FILTER (person_type = 'staff') AS teachers,
       max(last_modified_date) AS last_modified
FROM section_associations
WHERE person_type IN ('student', 'staff')
GROUP BY class_id, school_year
