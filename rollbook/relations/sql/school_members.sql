-- uses: known_schools, named_people, staff_main_role
SELECT DISTINCT school_id, user_id, if(person_type = 'staff', 'teacher', 'student') AS role,
       first_name AS given_name, last_surname AS family_name
FROM person_records
JOIN known_schools ON school_id = org_id
JOIN named_people USING (usi)
WHERE person_type = 'student' AND kind = 'studentSchool'
   OR person_type = 'staff' AND kind = 'staffSchool'
      AND usi IN (SELECT usi FROM staff_main_role WHERE role = 'teacher')
