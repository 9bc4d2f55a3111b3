-- uses: workplaces, staff_jobs
SELECT w.usi, w.school_id, w.create_date, coalesce(near.value, far.value) AS classification
FROM workplaces w
LEFT JOIN staff_jobs near ON near.usi = w.usi AND near.org_id = w.school_id
LEFT JOIN staff_jobs far ON far.usi = w.usi AND far.org_id = w.district_id
