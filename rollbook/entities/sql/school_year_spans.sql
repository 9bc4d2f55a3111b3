-- uses: lesson_days, known_schools
WITH own AS (
    SELECT district_id, school_year, school_id,
           min(calendar_date) AS own_first, max(calendar_date) AS own_last
    FROM lesson_days JOIN known_schools USING (school_id)
    GROUP BY ALL
), voted AS (
    SELECT *,
           count(*) OVER (PARTITION BY district_id, school_year, own_first) AS first_votes,
           count(*) OVER (PARTITION BY district_id, school_year, own_last) AS last_votes
    FROM own
), settled AS (
    SELECT *,
           first_value(own_first) OVER (district ORDER BY first_votes DESC, own_first) AS first_day,
           first_value(own_last) OVER (district ORDER BY last_votes DESC, own_last) AS last_day
    FROM voted
    WINDOW district AS (PARTITION BY district_id, school_year)
)
SELECT district_id, school_year, first_day, last_day,
       count(*) AS schools,
       count(*) FILTER (own_first <> first_day OR own_last <> last_day) AS differing_schools
FROM settled
GROUP BY ALL
