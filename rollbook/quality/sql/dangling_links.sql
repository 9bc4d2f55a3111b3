-- uses: entity_ids
WITH kinds (link, entity, targets) AS (
    SELECT 'orgs.parent', 'orgs', list(parent) FROM orgs
    UNION ALL SELECT 'courses.org', 'orgs', list(org) FROM courses
    UNION ALL SELECT 'classes.school', 'orgs', list(school) FROM classes
    UNION ALL SELECT 'enrollments.school', 'orgs', list(school) FROM enrollments
    UNION ALL SELECT 'users.roles', 'orgs', [r.org FOR r IN flatten(list(roles))] FROM users
    UNION ALL SELECT 'academicSessions.parent', 'academicSessions', list(parent)
    FROM academic_sessions
    UNION ALL SELECT 'courses.schoolYear', 'academicSessions', list(schoolYear) FROM courses
    UNION ALL SELECT 'classes.terms', 'academicSessions', flatten(list(terms)) FROM classes
    UNION ALL SELECT 'classes.course', 'courses', list(course) FROM classes
    UNION ALL SELECT 'enrollments.class', 'classes', list("class") FROM enrollments
    UNION ALL SELECT 'enrollments.user', 'users', list("user") FROM enrollments
), followed AS (
    SELECT link, target, target IS NOT NULL AND known.sourcedId IS NULL AS dangles
    FROM (SELECT link, entity, unnest(list_append(targets, NULL)) AS target FROM kinds) l
    LEFT JOIN (SELECT DISTINCT entity, sourcedId FROM entity_ids) known
        ON known.entity = l.entity AND known.sourcedId = l.target.sourcedId
)
SELECT link, count(target) AS links, count(*) FILTER (dangles) AS dangling,
       count(DISTINCT target.sourcedId) FILTER (dangles) AS missing_ids
FROM followed
GROUP BY link
