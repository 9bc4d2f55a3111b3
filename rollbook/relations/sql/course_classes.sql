-- uses: known_schools, named_sections
SELECT md5(concat(district_id, '-', course_code)) AS course_id,
       count(DISTINCT class_id) AS class_count,
       list_sort(list_distinct(list(class_id))) AS class_ids
FROM course_offerings
JOIN known_schools USING (school_id)
LEFT JOIN named_sections USING (school_id, school_year, session_name, local_course_code)
WHERE course_code IN (SELECT course_code FROM course_catalog)
GROUP BY 1
