-- uses: named_people, mapped_codes
WITH reported AS (
    SELECT usi, list(coalesce(m.value, '')) AS entries
    FROM person_records r
    JOIN descriptors d USING (descriptor_id)
    LEFT JOIN mapped_codes m ON m.descriptor_id = d.descriptor_id AND target = 'uri://roster/Race'
    WHERE kind = 'studentRace'
    GROUP BY usi
), students AS (
    SELECT p.*, coalesce(entries, []) AS races
    FROM named_people p LEFT JOIN reported USING (usi)
    WHERE person_type = 'student'
), held AS (
    FROM person_records WHERE kind = 'studentOrg'
)
SELECT user_id AS sourcedId,
       'active' AS status,
       greatest(s.last_modified_date,
                (SELECT max(last_modified_date) FROM held WHERE usi = s.usi)) AS dateLastModified,
       birth_date::VARCHAR AS birthDate,
       m.value AS sex,
       ('americanIndianOrAlaskaNative' IN races)::VARCHAR AS americanIndianOrAlaskaNative,
       ('asian' IN races)::VARCHAR AS asian,
       ('blackOrAfricanAmerican' IN races)::VARCHAR AS blackOrAfricanAmerican,
       ('nativeHawaiianOrOtherPacificIslander' IN races)::VARCHAR
           AS nativeHawaiianOrOtherPacificIslander,
       ('white' IN races)::VARCHAR AS white,
       (len(races) > 1)::VARCHAR AS demographicRaceTwoOrMoreRaces,
       (s.usi IN (SELECT usi FROM held WHERE is_hispanic))::VARCHAR AS hispanicOrLatinoEthnicity,
       (SELECT code_value FROM descriptors WHERE descriptor_id = s.country_descriptor_id)
           AS countryOfBirthCode,
       (SELECT code_value FROM descriptors WHERE descriptor_id = s.state_descriptor_id)
           AS stateOfBirthAbbreviation,
       birth_city AS cityOfBirth,
       NULL::VARCHAR AS publicSchoolResidenceStatus,
       to_json({source: {resource: 'students', naturalKey: {studentUniqueId: unique_id}}})::VARCHAR
           AS metadata
FROM students s
LEFT JOIN mapped_codes m ON m.descriptor_id = sex_descriptor_id AND target = 'uri://roster/Sex'
