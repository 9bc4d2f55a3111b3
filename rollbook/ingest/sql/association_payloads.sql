-- uses: logged_writes
WITH fields AS (
    SELECT *,
           nullif(payload ->> '$.studentReference.studentUniqueId', '') AS unique_id,
           try_cast(payload ->> '$.sectionReference.schoolId' AS BIGINT) AS school_id,
           try_cast(payload ->> '$.sectionReference.schoolYear' AS INTEGER) AS school_year,
           nullif(payload ->> '$.sectionReference.sessionName', '') AS session_name,
           nullif(payload ->> '$.sectionReference.localCourseCode', '') AS local_course_code,
           nullif(payload ->> '$.sectionReference.sectionIdentifier', '') AS section_identifier,
           try_cast(payload ->> 'beginDate' AS DATE) AS begin_date,
           try_cast(payload ->> 'endDate' AS DATE) AS end_date,
           [replace(t, 'UBIGINT', 'BIGINT') FOR t IN json_type(payload, [
               '$.sectionReference.schoolId', '$.sectionReference.schoolYear',
               '$.sectionReference.sessionName', '$.sectionReference.localCourseCode',
               '$.sectionReference.sectionIdentifier', '$.studentReference.studentUniqueId'
           ])] AS json_types
    FROM logged_writes
    WHERE resource_name = 'studentSectionAssociations'
)
SELECT fields.*, usi,
       CASE WHEN payload IS NULL THEN 'malformed'
            WHEN (json_types = ['BIGINT', 'BIGINT', 'VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
                  AND (unique_id || session_name || local_course_code || section_identifier)
                      IS NOT NULL
                  AND strftime(begin_date, '%Y-%m-%d') = (payload ->> 'beginDate')
                  AND strftime(end_date, '%Y-%m-%d') IS NOT DISTINCT FROM (payload ->> 'endDate')
                 ) IS NOT TRUE THEN 'bad_field'
            WHEN usi IS NULL OR s.last_modified_date IS NULL THEN 'unknown_reference'
       END AS reason
FROM fields
LEFT JOIN (SELECT usi, unique_id FROM people WHERE person_type = 'student') USING (unique_id)
LEFT JOIN sections s
    USING (school_id, school_year, session_name, local_course_code, section_identifier)
