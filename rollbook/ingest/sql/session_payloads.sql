-- uses: logged_writes, known_schools
WITH fields AS (
    SELECT *,
           try_cast(payload ->> '$.schoolReference.schoolId' AS BIGINT) AS school_id,
           try_cast(payload ->> '$.schoolYearTypeReference.schoolYear' AS INTEGER) AS school_year,
           nullif(payload ->> 'sessionName', '') AS session_name,
           try_cast(payload ->> 'beginDate' AS DATE) AS begin_date,
           try_cast(payload ->> 'endDate' AS DATE) AS end_date,
           nullif(payload ->> 'termDescriptor', '') AS term,
           try_cast(payload ->> 'totalInstructionalDays' AS INTEGER) AS total_instructional_days,
           [replace(t, 'UBIGINT', 'BIGINT') FOR t IN json_type(payload, [
               '$.schoolReference.schoolId', '$.schoolYearTypeReference.schoolYear',
               '$.totalInstructionalDays', '$.sessionName', '$.termDescriptor'])] AS json_types
    FROM logged_writes
    WHERE resource_name = 'sessions'
)
SELECT fields.*, d.descriptor_id AS term_descriptor_id,
       CASE WHEN payload IS NULL THEN 'malformed'
            WHEN (json_types = ['BIGINT', 'BIGINT', 'BIGINT', 'VARCHAR', 'VARCHAR']
                  AND (school_id || session_name || school_year || term
                       || total_instructional_days) IS NOT NULL
                  AND strftime(begin_date, '%Y-%m-%d') = (payload ->> 'beginDate')
                  AND strftime(end_date, '%Y-%m-%d') = (payload ->> 'endDate')
                 ) IS NOT TRUE THEN 'bad_field'
            WHEN d.descriptor_id IS NULL OR school_id NOT IN (SELECT school_id FROM known_schools)
                THEN 'unknown_reference'
       END AS reason
FROM fields
LEFT JOIN descriptors d
    ON d.namespace = regexp_extract(term, '^([^#]*)#', 1)
    AND d.code_value = substr(term, strpos(term, '#') + 1)
