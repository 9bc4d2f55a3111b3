SELECT usi, school_year,
       first(code_value ORDER BY entry_date DESC NULLS FIRST, exit_date DESC NULLS FIRST,
             code_value DESC) AS grade_level
FROM person_records
JOIN descriptors USING (descriptor_id)
WHERE kind = 'studentSchool'
GROUP BY usi, school_year
