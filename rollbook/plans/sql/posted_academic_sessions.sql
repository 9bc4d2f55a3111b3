-- uses: ingest_sessions
WITH school_sessions AS (SELECT * EXCLUDE (change) FROM ingest_sessions)
FROM (${academic_sessions})
