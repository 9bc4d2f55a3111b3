-- uses: offered_sections
WITH used AS (
    SELECT DISTINCT section_identifier, unnest(class_periods) AS period FROM sections
), own AS (
    SELECT *, list_sort(list_distinct(coalesce(class_periods, []))) AS own_periods
    FROM offered_sections
)
SELECT class_id, school_id, school_year, own_periods,
       list(period ORDER BY period) AS borrowed_periods
FROM own JOIN used USING (section_identifier)
WHERE NOT list_contains(own_periods, period)
GROUP BY class_id, school_id, school_year, own_periods, session_name, local_course_code,
         section_identifier
