-- uses: known_schools
WITH checks (rule, found) AS (
    SELECT 'org_district',
           district_id IN (SELECT org_id FROM education_orgs WHERE org_type = 'district')
    FROM education_orgs WHERE district_id IS NOT NULL
    UNION ALL SELECT 'session_school', school_id IN (SELECT school_id FROM known_schools)
    FROM school_sessions
    UNION ALL SELECT 'calendar_school', school_id IN (SELECT school_id FROM known_schools)
    FROM calendar_dates
    UNION ALL SELECT 'offering_session', begin_date IS NOT NULL
    FROM course_offerings LEFT JOIN school_sessions USING (school_id, school_year, session_name)
    UNION ALL SELECT 'offering_course', course_title IS NOT NULL
    FROM course_offerings o
    LEFT JOIN course_catalog c ON c.course_code = o.course_code AND c.org_id = o.course_org_id
    UNION ALL SELECT 'section_offering', course_code IS NOT NULL
    FROM sections
    LEFT JOIN course_offerings USING (school_id, school_year, session_name, local_course_code)
    UNION ALL SELECT 'association_section', s.last_modified_date IS NOT NULL
    FROM section_associations
    LEFT JOIN sections s
        USING (school_id, school_year, session_name, local_course_code, section_identifier)
    UNION ALL SELECT 'association_person', unique_id IS NOT NULL
    FROM section_associations LEFT JOIN people USING (usi, person_type)
    UNION ALL SELECT 'record_person', usi IN (SELECT usi FROM people) FROM person_records
    UNION ALL SELECT 'record_org', org_id IN (SELECT org_id FROM education_orgs)
    FROM person_records WHERE org_id IS NOT NULL
    UNION ALL SELECT 'record_descriptor', descriptor_id IN (SELECT descriptor_id FROM descriptors)
    FROM person_records WHERE descriptor_id IS NOT NULL
    UNION ALL SELECT unnest([
        'org_district', 'session_school', 'calendar_school', 'offering_session', 'offering_course',
        'section_offering', 'association_section', 'association_person', 'record_person',
        'record_org', 'record_descriptor']), NULL
)
SELECT rule, count(found) AS checked_rows, count(*) FILTER (NOT found) AS orphan_rows
FROM checks
GROUP BY rule
