-- uses: offered_sections
WITH linked AS (
    SELECT *,
           md5(course_org_id || '-' || course_code) AS course_id,
           md5(school_id::VARCHAR) AS org_id,
           md5(school_id || '-' || session_name) AS term_id
    FROM offered_sections
), pooled AS (
    SELECT section_identifier, string_agg(period, ',' ORDER BY period) AS periods
    FROM (SELECT DISTINCT section_identifier, unnest(class_periods) AS period FROM sections)
    GROUP BY ALL
)
SELECT class_id AS sourcedId,
       'active' AS status,
       last_modified_date AS dateLastModified,
       coalesce(local_course_title, '') AS title,
       local_course_code AS classCode,
       'scheduled' AS classType,
       classroom_code AS location,
       NULL::VARCHAR AS grades,
       NULL::VARCHAR AS subjects,
       {href: '/courses/' || course_id, sourcedId: course_id, type: 'course'} AS course,
       {href: '/orgs/' || org_id, sourcedId: org_id, type: 'org'} AS school,
       [{href: '/academicSessions/' || term_id, sourcedId: term_id, type: 'academicSession'}]
           AS terms,
       NULL::VARCHAR AS subjectCodes,
       periods,
       NULL::VARCHAR AS resources,
       to_json({source: {resource: 'sections', naturalKey: {
           localCourseCode: local_course_code, schoolid: school_id,
           sectionIdentifier: section_identifier, sessionName: session_name}}})::VARCHAR AS metadata
FROM linked
LEFT JOIN pooled USING (section_identifier)
