-- uses: academic_sessions, posted_academic_sessions
WITH reduced AS (
    FROM (SELECT *, false AS is_source FROM academic_sessions
          UNION ALL SELECT *, true FROM posted_academic_sessions)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_source, sourcedId
        ORDER BY dateLastModified DESC NULLS LAST, schoolYear DESC, startDate DESC, endDate DESC,
                 type DESC)
)
SELECT * EXCLUDE (is_source),
       CASE WHEN count(*) OVER (PARTITION BY sourcedId) = 1 THEN if(is_source, 'insert', 'stale')
            WHEN count(*) OVER (PARTITION BY sourcedId, dateLastModified, metadata) = 2 THEN 'same'
            ELSE 'update' END AS change
FROM reduced
QUALIFY is_source = (change IN ('insert', 'update'))
