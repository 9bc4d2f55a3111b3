-- uses: workplaces, staff_jobs
SELECT w.usi, school_id, district_id, code_value AS job_code, value AS classification
FROM workplaces w
JOIN staff_jobs j ON j.usi = w.usi AND j.org_id = w.district_id
JOIN descriptors USING (descriptor_id)
WHERE w.district_id IN (SELECT org_id FROM education_orgs WHERE org_type = 'district')
