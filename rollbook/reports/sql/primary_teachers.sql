-- uses: seats, mapped_codes
WITH teaching AS (
    SELECT *, position_descriptor_id IN (
        SELECT descriptor_id FROM mapped_codes
        WHERE target = 'uri://roster/Position' AND value = 'TRUE') AS leads
    FROM seats
    WHERE person_type = 'staff'
)
SELECT school_id, school_year, session_name, local_course_code, section_identifier,
       count(DISTINCT usi) AS teachers,
       count(DISTINCT usi) FILTER (leads) AS primaries,
       if(primaries = 1, min(user_id) FILTER (leads), NULL) AS primary_user_id
FROM sections
LEFT JOIN teaching
    USING (school_id, school_year, session_name, local_course_code, section_identifier)
GROUP BY 1, 2, 3, 4, 5
