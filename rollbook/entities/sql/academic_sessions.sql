-- uses: school_year_spans, known_schools, mapped_codes
SELECT md5(school_id || '-' || session_name) AS sourcedId,
       'active' AS status,
       last_modified_date AS dateLastModified,
       m.code_value AS title,
       m.value AS type,
       begin_date::VARCHAR AS startDate,
       end_date::VARCHAR AS endDate,
       {href: '/academicSessions/' || md5(school_year::VARCHAR),
        sourcedId: md5(school_year::VARCHAR), type: 'academicSession'} AS parent,
       school_year::VARCHAR AS schoolYear,
       to_json({source: {resource: 'sessions',
                         naturalKey: {schoolId: school_id, sessionName: session_name}}
               })::VARCHAR AS metadata
FROM school_sessions
JOIN known_schools USING (school_id)
JOIN mapped_codes m ON m.descriptor_id = term_descriptor_id AND m.target = 'uri://roster/Term'
UNION ALL
SELECT md5(school_year::VARCHAR), 'active', NULL, (school_year - 1) || '-' || school_year,
       'schoolYear', first_day::VARCHAR, last_day::VARCHAR, NULL, school_year::VARCHAR,
       to_json({source: {resource: 'schoolYearTypes', naturalKey: {schoolYear: school_year}}
               })::VARCHAR
FROM school_year_spans
