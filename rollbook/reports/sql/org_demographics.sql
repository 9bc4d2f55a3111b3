-- uses: seats, known_schools, demographics
WITH enrolled AS (
    SELECT DISTINCT unnest(['school', 'district']) AS level,
           unnest([school_id, district_id]) AS org_id, school_year, usi, user_id
    FROM seats JOIN known_schools USING (school_id)
    WHERE person_type = 'student'
)
SELECT level, org_id, school_year,
       count(DISTINCT usi) AS students,
       count(DISTINCT usi) FILTER (sex = 'female') AS female,
       count(DISTINCT usi) FILTER (sex = 'male') AS male,
       count(DISTINCT usi) FILTER (hispanicOrLatinoEthnicity = 'true') AS hispanic,
       count(DISTINCT usi) FILTER (demographicRaceTwoOrMoreRaces = 'true') AS two_or_more
FROM enrolled JOIN demographics ON sourcedId = user_id
WHERE org_id IS NOT NULL
GROUP BY level, org_id, school_year
