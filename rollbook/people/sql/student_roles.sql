-- uses: known_schools
WITH stays AS (
    SELECT usi, org_id, is_primary, md5(org_id::VARCHAR) AS id,
           first_value(org_id) OVER (PARTITION BY usi ORDER BY entry_date DESC NULLS FIRST, org_id)
               AS latest_school_id
    FROM person_records JOIN known_schools ON school_id = org_id
    WHERE kind = 'studentSchool'
), typed AS (
    SELECT *, if(is_primary OR org_id = latest_school_id, 'primary', 'secondary') AS role_type
    FROM stays
)
SELECT usi, latest_school_id,
       list({roleType: role_type, role: 'student',
             org: {href: '/orgs/' || id, sourcedId: id, type: 'org'}}
            ORDER BY org_id, role_type) AS roles
FROM typed
GROUP BY usi, latest_school_id
