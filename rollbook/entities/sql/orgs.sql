WITH placed AS (
    SELECT o.*,
           CASE o.org_type
               WHEN 'school' THEN md5(above.org_uuid)
               WHEN 'district' THEN md5(o.state_id::VARCHAR)
           END AS parent_id
    FROM education_orgs o
    LEFT JOIN education_orgs above ON above.org_id = o.district_id
    WHERE o.org_type IN ('school', 'district', 'state')
)
SELECT md5(org_id::VARCHAR) AS sourcedId,
       'active' AS status,
       last_modified_date AS dateLastModified,
       org_name AS name,
       org_type AS type,
       org_id::VARCHAR AS identifier,
       if(parent_id IS NULL, NULL,
          {href: '/orgs/' || parent_id, sourcedId: parent_id, type: 'org'}) AS parent,
       NULL::VARCHAR AS children,
       '{"source":{"resource":' || CASE org_type
           WHEN 'school' THEN '"schools","naturalKey":{"schoolId":'
           WHEN 'district' THEN '"localEducationAgencies","naturalKey":{"localEducationAgencyId":'
           ELSE '"stateEducationAgencies","naturalKey":{"stateEducationAgencyId":'
       END || org_id || '}}}' AS metadata
FROM placed
