-- uses: academic_sessions, posted_academic_sessions
WITH recent AS (
    FROM posted_academic_sessions WHERE dateLastModified > TIMESTAMP '2025-03-01'
)
SELECT *, 'snapshot' AS origin,
       EXISTS (FROM recent r WHERE r.sourcedId = s.sourcedId AND r.schoolYear = s.schoolYear)
           AS superseded
FROM academic_sessions s
UNION ALL
SELECT *, 'live', false FROM recent
