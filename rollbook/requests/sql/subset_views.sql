-- uses: academic_sessions, orgs, users
SELECT type || 's' AS collection, sourcedId, dateLastModified, title AS label
FROM academic_sessions WHERE type IN ('term', 'gradingPeriod')
UNION ALL
SELECT 'schools', sourcedId, dateLastModified, name FROM orgs WHERE type = 'school'
UNION ALL
SELECT role || 's', sourcedId, dateLastModified, identifier
FROM users WHERE role IN ('student', 'teacher')
