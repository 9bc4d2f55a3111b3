SELECT org_id AS school_id, district_id
FROM education_orgs
WHERE org_type = 'school'
