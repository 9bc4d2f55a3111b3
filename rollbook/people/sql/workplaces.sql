-- uses: known_schools
SELECT usi, school_id, district_id, create_date
FROM person_records JOIN known_schools ON school_id = org_id
WHERE kind = 'staffSchool'
