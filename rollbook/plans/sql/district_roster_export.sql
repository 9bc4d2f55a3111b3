-- uses: known_schools, offered_sections, seats
SELECT district_id,
       count(*) FILTER (item = 'school') AS schools,
       count(*) FILTER (item = 'class') AS class_rows,
       count(usi) AS enrollment_rows,
       count(DISTINCT usi) FILTER (item = 'student') AS students,
       count(DISTINCT usi) FILTER (item = 'staff') AS teachers
FROM (SELECT school_id, 'school' AS item, NULL AS usi FROM known_schools
      UNION ALL SELECT school_id, 'class', NULL FROM offered_sections
      UNION ALL SELECT school_id, person_type, usi FROM seats)
JOIN known_schools USING (school_id)
GROUP BY district_id
