-- uses: collection_names
SELECT collection, entity,
       string_split('sourcedId status dateLastModified ' || filterable, ' ') AS filter_fields,
       list_concat(filter_fields, string_split('metadata ' || others, ' ')) AS listed_fields
FROM collection_names
JOIN (VALUES
    ('academicSessions', 'title type startDate endDate schoolYear', 'parent'),
    ('classes', 'title classCode classType location periods',
     'grades subjects course school terms subjectCodes resources'),
    ('courses', 'title courseCode', 'schoolYear grades subjects org subjectCodes'),
    ('demographics',
     'birthDate sex americanIndianOrAlaskaNative asian blackOrAfricanAmerican '
         || 'nativeHawaiianOrOtherPacificIslander white demographicRaceTwoOrMoreRaces '
         || 'hispanicOrLatinoEthnicity countryOfBirthCode stateOfBirthAbbreviation cityOfBirth',
     'publicSchoolResidenceStatus'),
    ('enrollments', 'role primary beginDate endDate', 'class user school'),
    ('orgs', 'name type identifier', 'parent children'),
    ('users',
     'username enabledUser givenName familyName middleName preferredFirstName '
         || 'preferredMiddleName preferredLastName identifier email',
     'userMasterIdentifier userIds pronouns roles userProfiles sms phone agentSourceIds grades '
         || 'password')
) fields (entity, filterable, others) USING (entity)
