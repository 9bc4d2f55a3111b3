-- uses: academic_sessions, classes, courses, demographics, enrollments, orgs, users
SELECT entity, sourcedId, count(*) AS row_count, count(DISTINCT content) AS variants
FROM (
    SELECT 'academicSessions' AS entity, sourcedId, to_json(r) AS content FROM academic_sessions r
    UNION ALL SELECT 'classes', sourcedId, to_json(r) FROM classes r
    UNION ALL SELECT 'courses', sourcedId, to_json(r) FROM courses r
    UNION ALL SELECT 'demographics', sourcedId, to_json(r) FROM demographics r
    UNION ALL SELECT 'enrollments', sourcedId, to_json(r) FROM enrollments r
    UNION ALL SELECT 'orgs', sourcedId, to_json(r) FROM orgs r
    UNION ALL SELECT 'users', sourcedId, to_json(r) FROM users r
)
GROUP BY entity, sourcedId
HAVING count(*) > 1
