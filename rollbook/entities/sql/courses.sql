-- uses: known_schools
SELECT md5(concat(district_id, '-', course_code)) AS sourcedId,
       'active' AS status,
       last_modified_date AS dateLastModified,
       course_title AS title,
       {href: '/academicSessions/' || md5(school_year::VARCHAR),
        sourcedId: md5(school_year::VARCHAR), type: 'academicSession'} AS schoolYear,
       course_code AS courseCode,
       NULL::VARCHAR AS grades,
       NULL::VARCHAR AS subjects,
       {href: concat('/orgs/', md5(district_id::VARCHAR)),
        sourcedId: md5(district_id::VARCHAR), type: 'org'} AS org,
       NULL::VARCHAR AS subjectCodes,
       to_json({source: {resource: 'courses',
                         naturalKey: {localEducationAgencyId: district_id, courseCode: course_code}}
               })::VARCHAR AS metadata
FROM (
    SELECT DISTINCT course_code, school_year, district_id
    FROM course_offerings JOIN known_schools USING (school_id)
)
JOIN course_catalog USING (course_code)
