-- uses: blank_users, student_roles
SELECT u.* EXCLUDE (usi, person_type) REPLACE (
           coalesce(e.email_address, '') AS username,
           [{type: 'contactUniqueId', identifier: identifier}] AS userIds,
           'parent' AS role,
           [{roleType: x.roleType, role: 'parent', org: x.org} FOR x IN r.roles] AS roles,
           e.email_address AS email,
           to_json({source: {resource: 'contacts', naturalKey: {contactUniqueId: identifier}}
                   })::VARCHAR AS metadata)
FROM blank_users u
LEFT JOIN (FROM person_records WHERE kind = 'contactStudent') child ON child.usi = u.usi
LEFT JOIN (FROM person_records WHERE kind = 'contactEmail' AND is_primary AND NOT do_not_publish) e
    ON e.usi = child.usi
LEFT JOIN (FROM student_roles WHERE usi IN (SELECT usi FROM people WHERE person_type = 'student')) r
    ON r.usi = child.student_usi
WHERE u.person_type = 'contact'
