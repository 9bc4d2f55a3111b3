-- uses: posted_academic_sessions
SELECT DISTINCT sourcedId, schoolYear, type, title, startDate, endDate, dateLastModified
FROM posted_academic_sessions
WHERE parent IS NOT NULL
