SELECT *,
       md5(lower(concat_ws('-', local_course_code, school_id, section_identifier, session_name)))
           AS class_id
FROM sections
