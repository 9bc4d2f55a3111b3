-- uses: session_payloads
WITH versions AS (
    SELECT *, NULL AS call_id FROM school_sessions
    UNION ALL
    SELECT school_id, school_year, session_name, begin_date, end_date, term_descriptor_id,
           total_instructional_days, sent_at, call_id
    FROM session_payloads
    WHERE reason IS NULL
)
SELECT * EXCLUDE (call_id),
       CASE WHEN call_id IS NULL THEN 'kept'
            WHEN bool_or(call_id IS NULL) OVER same_key THEN 'update'
            ELSE 'insert' END AS change
FROM versions
WINDOW same_key AS (PARTITION BY school_id, school_year, session_name)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY call_id IS NULL, last_modified_date DESC, call_id DESC)
