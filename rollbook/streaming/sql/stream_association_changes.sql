-- uses: association_payloads
SELECT usi, school_id, school_year, session_name, local_course_code, section_identifier, begin_date,
       if(http_method = 'POST', end_date, NULL) AS end_date,
       if(http_method = 'POST', 'active', 'tobedeleted') AS status,
       call_id AS last_call_id, sent_at AS last_modified_date
FROM association_payloads
WHERE reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY usi, school_id, school_year, session_name, local_course_code, section_identifier,
                 begin_date
    ORDER BY sent_at DESC, call_id DESC)
