-- uses: staff_classification
WITH staff AS (
    SELECT usi, min(classification) AS least,
           usi IN (SELECT usi FROM section_associations WHERE person_type = 'staff') AS teaches
    FROM staff_classification
    GROUP BY usi
)
SELECT usi, coalesce(least, 'teacher') AS role, teaches
FROM staff
WHERE least IS NOT NULL OR teaches
