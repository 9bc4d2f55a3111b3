WITH RECURSIVE ties AS (
    SELECT unnest([usi, student_usi]) AS usi, unnest([student_usi, usi]) AS relative
    FROM person_records
    WHERE kind = 'contactStudent'
      AND usi IN (SELECT usi FROM people WHERE person_type = 'contact')
      AND student_usi IN (SELECT usi FROM people WHERE person_type = 'student')
), least_reached (usi, household_id) USING KEY (usi) AS (
    SELECT usi, usi FROM people WHERE person_type IN ('student', 'contact')
    UNION ALL
    SELECT t.relative, min(changed.household_id)
    FROM least_reached changed
    JOIN ties t ON t.usi = changed.usi
    JOIN recurring.least_reached known ON known.usi = t.relative
    WHERE changed.household_id < known.household_id
    GROUP BY t.relative
)
SELECT usi, person_type, household_id,
       count(*) FILTER (person_type = 'student') OVER household AS students,
       count(*) FILTER (person_type = 'contact') OVER household AS contacts
FROM least_reached JOIN people USING (usi)
WINDOW household AS (PARTITION BY household_id)
