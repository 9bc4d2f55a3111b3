-- uses: known_schools, mapped_codes
SELECT DISTINCT s.*, m.value AS type, md5(school_id || '-' || session_name) AS session_id
FROM school_sessions s
JOIN known_schools USING (school_id)
JOIN mapped_codes m ON m.descriptor_id = term_descriptor_id AND target = 'uri://roster/Term'
