-- uses: named_people
SELECT usi, person_type,
       user_id AS sourcedId, 'active' AS status, last_modified_date AS dateLastModified,
       unset AS userMasterIdentifier, '' AS username, NULL AS userIds, 'true' AS enabledUser,
       first_name AS givenName, last_surname AS familyName, middle_name AS middleName,
       preferred_first_name AS preferredFirstName, unset AS preferredMiddleName,
       preferred_last_surname AS preferredLastName, unset AS pronouns, unset AS role,
       NULL AS roles, unset AS userProfiles, unique_id AS identifier, unset AS email, unset AS sms,
       unset AS phone, unset AS agentSourceIds, NULL::VARCHAR[] AS grades, unset AS password,
       unset AS metadata
FROM (SELECT *, NULL::VARCHAR AS unset FROM named_people)
