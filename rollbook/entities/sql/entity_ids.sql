-- uses: academic_sessions, classes, courses, demographics, enrollments, orgs, users
SELECT 'academicSessions' AS entity, sourcedId, dateLastModified FROM academic_sessions
UNION ALL SELECT 'classes', sourcedId, dateLastModified FROM classes
UNION ALL SELECT 'courses', sourcedId, dateLastModified FROM courses
UNION ALL SELECT 'demographics', sourcedId, dateLastModified FROM demographics
UNION ALL SELECT 'enrollments', sourcedId, dateLastModified FROM enrollments
UNION ALL SELECT 'orgs', sourcedId, dateLastModified FROM orgs
UNION ALL SELECT 'users', sourcedId, dateLastModified FROM users
