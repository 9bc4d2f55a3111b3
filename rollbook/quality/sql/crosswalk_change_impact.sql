-- uses: named_people, staff_main_role, proposed_mappings
SELECT user_id, stored.role AS old_role, proposed.role AS new_role
FROM named_people
LEFT JOIN staff_main_role stored USING (usi)
LEFT JOIN (
    WITH descriptor_mappings AS (FROM proposed_mappings)
    FROM (${staff_main_role})
) proposed USING (usi)
WHERE person_type = 'staff' AND old_role IS DISTINCT FROM new_role
