-- uses: mapped_codes
SELECT usi, org_id, r.descriptor_id, m.value
FROM person_records r
LEFT JOIN mapped_codes m ON m.descriptor_id = r.descriptor_id AND target = 'uri://roster/StaffClass'
WHERE kind = 'staffAssignment'
