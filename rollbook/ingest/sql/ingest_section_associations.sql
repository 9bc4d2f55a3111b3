-- uses: association_payloads
WITH versions AS (
    SELECT *, NULL AS call_id, false AS deleted FROM section_associations
    UNION ALL
    SELECT usi, 'student', school_id, school_year, session_name, local_course_code,
           section_identifier, begin_date, end_date, NULL, sent_at, call_id, http_method = 'DELETE'
    FROM association_payloads
    WHERE reason IS NULL
)
SELECT * EXCLUDE (call_id, deleted),
       CASE WHEN call_id IS NULL THEN 'kept'
            WHEN bool_or(call_id IS NULL) OVER same_key THEN 'update'
            ELSE 'insert' END AS change
FROM versions
WINDOW same_key AS (PARTITION BY usi, school_id, school_year, session_name, local_course_code,
                                 section_identifier, begin_date)
QUALIFY NOT deleted AND 1 = row_number() OVER (
    same_key ORDER BY call_id IS NULL, last_modified_date DESC, call_id DESC)
