-- uses: courses
SELECT sourcedId, title, courseCode, schoolYear
FROM courses
WHERE regexp_matches(title, '(Inquiry|Practice|Patterns) [1-3]')
