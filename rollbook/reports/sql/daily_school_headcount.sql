-- uses: lesson_days
SELECT d.school_id, d.school_year, calendar_date, count(DISTINCT usi) AS students
FROM (SELECT DISTINCT school_id, school_year, calendar_date FROM lesson_days) d
LEFT JOIN (
    SELECT DISTINCT school_id, school_year, usi, begin_date, end_date
    FROM section_associations WHERE person_type = 'student'
) a ON a.school_id = d.school_id AND a.school_year = d.school_year
   AND coalesce(begin_date, DATE '-infinity') <= calendar_date
   AND coalesce(end_date, DATE 'infinity') > calendar_date
GROUP BY ALL
