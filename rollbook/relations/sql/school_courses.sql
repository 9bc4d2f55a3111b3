-- uses: known_schools
WITH offered AS (
    SELECT school_id, school_year, course_code, district_id, count(*) AS offerings
    FROM course_offerings JOIN known_schools USING (school_id)
    GROUP BY ALL
)
SELECT school_id, school_year, course_code,
       md5(concat(district_id, '-', course_code)) AS course_id, course_title AS title, offerings
FROM offered JOIN course_catalog USING (course_code)
QUALIFY 1 = row_number() OVER (
    PARTITION BY school_id, school_year, course_code
    ORDER BY org_id IS DISTINCT FROM district_id, org_id)
