-- uses: typed_sessions, offered_sections
SELECT school_id, school_year, session_name, session_id AS term_id,
       list_sort(list_distinct(list(class_id))) AS class_ids
FROM typed_sessions
LEFT JOIN offered_sections USING (school_id, school_year, session_name)
WHERE type = 'term'
GROUP BY ALL
