-- uses: academic_sessions, posted_academic_sessions
SELECT 'stopped' AS phase, * EXCLUDE (status, parent, metadata) FROM academic_sessions
UNION ALL
SELECT 'finished', * EXCLUDE (status, parent, metadata) FROM posted_academic_sessions
