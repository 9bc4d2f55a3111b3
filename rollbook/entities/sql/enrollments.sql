-- uses: seats
SELECT enrollment_id AS sourcedId,
       'active' AS status,
       last_modified_date AS dateLastModified,
       {href: '/classes/' || class_id, sourcedId: class_id, type: 'class'} AS "class",
       {href: '/users/' || md5(unique_id), sourcedId: md5(unique_id), type: 'user'} AS "user",
       {href: '/orgs/' || md5(school_id::VARCHAR), sourcedId: md5(school_id::VARCHAR), type: 'org'}
           AS school,
       role,
       'false' AS "primary",
       begin_date::VARCHAR AS beginDate,
       end_date::VARCHAR AS endDate,
       json_object('source', json_object(
           'resource', person_type || 'SectionAssociations',
           'naturalKey', json_object(
               person_type || 'UniqueId', unique_id, 'localCourseCode', local_course_code,
               'schoolId', school_id, 'sectionIdentifier', section_identifier,
               'sessionName', session_name, 'beginDate', begin_date)))::VARCHAR AS metadata
FROM seats
