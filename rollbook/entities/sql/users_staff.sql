-- uses: blank_users, staff_email, staff_roles, staff_main_role, user_identifiers
SELECT u.* EXCLUDE (usi, person_type) REPLACE (
           coalesce(e.email, '') AS username,
           if(i.ids IS NULL, NULL,
              list_concat([{type: 'staffUniqueId', identifier: identifier}], i.ids)) AS userIds,
           m.role AS role,
           r.roles AS roles,
           e.email AS email,
           to_json({source: {resource: 'staffs', naturalKey: {staffUniqueId: identifier},
                             staffClassification: m.role}})::VARCHAR AS metadata)
FROM blank_users u
LEFT JOIN staff_email e ON e.usi = u.usi
LEFT JOIN staff_roles r ON r.usi = u.usi
LEFT JOIN staff_main_role m ON m.usi = u.usi
LEFT JOIN user_identifiers i ON i.usi = u.usi
WHERE u.person_type = 'staff'
