-- uses: mapped_codes
WITH used (kind, descriptor_id) AS (
    SELECT 'Term', term_descriptor_id FROM school_sessions
    UNION ALL SELECT 'Calendar', event_descriptor_id FROM calendar_dates
    UNION ALL SELECT 'Sex', sex_descriptor_id FROM people
    UNION ALL SELECT 'Race', descriptor_id FROM person_records WHERE kind = 'studentRace'
    UNION ALL SELECT 'StaffClass', descriptor_id FROM person_records WHERE kind = 'staffAssignment'
    UNION ALL SELECT 'Position', position_descriptor_id FROM section_associations
)
SELECT kind, u.descriptor_id, namespace, d.code_value, count(*) AS row_count
FROM used u
LEFT JOIN descriptors d ON d.descriptor_id = u.descriptor_id
ANTI JOIN mapped_codes m ON m.descriptor_id = u.descriptor_id AND target = 'uri://roster/' || kind
WHERE u.descriptor_id IS NOT NULL
GROUP BY ALL
