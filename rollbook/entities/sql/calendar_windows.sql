-- uses: lesson_days
SELECT school_id, school_year, calendar_code,
       min(calendar_date) AS first_day,
       max(calendar_date) AS last_day,
       list_sort(list(DISTINCT code_value)) AS event_codes
FROM (FROM lesson_days UNION ALL SELECT * REPLACE (NULL AS calendar_code) FROM lesson_days)
GROUP BY ALL
