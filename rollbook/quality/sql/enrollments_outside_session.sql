SELECT DISTINCT usi, school_id, school_year, session_name, local_course_code, section_identifier,
       a.begin_date, a.end_date,
       coalesce(a.begin_date NOT BETWEEN s.begin_date AND s.end_date, false) AS begins_outside,
       coalesce(a.end_date NOT BETWEEN s.begin_date AND s.end_date, false) AS ends_outside,
       coalesce(a.end_date < a.begin_date, false) AS reversed
FROM section_associations a
JOIN school_sessions s USING (school_id, school_year, session_name)
WHERE begins_outside OR ends_outside OR reversed
