-- uses: offered_sections, seats
SELECT school_id, c.class_id,
       count(DISTINCT user_id) FILTER (role = 'student') AS students,
       count(DISTINCT user_id) FILTER (role = 'teacher') AS teachers,
       list_sort(list_distinct(list(if(role = 'student', user_id, NULL)))) AS student_ids,
       list_sort(list_distinct(list(if(role = 'teacher', user_id, NULL)))) AS teacher_ids
FROM offered_sections c
LEFT JOIN seats USING (school_id, school_year, session_name, local_course_code, section_identifier)
GROUP BY school_id, c.class_id
