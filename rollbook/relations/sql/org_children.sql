SELECT md5(p.org_id::VARCHAR) AS sourcedId, p.org_type AS type,
       [{href: '/orgs/' || id, sourcedId: id, type: 'org'}
        FOR id IN list_sort(list_distinct(list(md5(c.org_id::VARCHAR))))] AS children
FROM education_orgs p
LEFT JOIN education_orgs c
    ON p.org_type = 'district' AND c.org_type = 'school' AND c.district_id = p.org_id
    OR p.org_type = 'state' AND c.org_type = 'district' AND c.state_id = p.org_id
WHERE p.org_type IN ('district', 'state')
GROUP BY p.org_id, p.org_type
