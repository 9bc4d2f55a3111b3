-- uses: association_payloads, logged_reads
WITH writes AS (
    SELECT usi, 'student' AS person_type, school_id, school_year, session_name, local_course_code,
           section_identifier, begin_date, end_date, sent_at AS valid_from,
           http_method = 'DELETE' AS deleted
    FROM association_payloads
    WHERE reason IS NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY usi, school_id, school_year, session_name,
                                         local_course_code, section_identifier, begin_date, sent_at)
), states AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY usi, school_id, school_year, session_name, local_course_code,
                     section_identifier, begin_date
        ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM (SELECT DISTINCT *, false AS deleted FROM section_associations
          UNION ALL BY NAME FROM writes)
), versions AS (
    WITH section_associations AS (FROM states WHERE NOT deleted)
    FROM (${seats})
)
SELECT enrollment_id AS sourcedId, role,
       begin_date::VARCHAR AS beginDate, end_date::VARCHAR AS endDate, valid_from, valid_to,
       (SELECT coalesce(list_sort(list(call_id)), []) FROM logged_reads
        WHERE resource_name = 'enrollments' AND resource_id = enrollment_id
          AND (sent_at < valid_from OR sent_at >= valid_to) IS NOT TRUE) AS lookup_ids
FROM versions
