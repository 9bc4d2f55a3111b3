-- uses: users
SELECT sourcedId, identifier, givenName, familyName, dateLastModified
FROM users
WHERE familyName = 'Brevanto' AND dateLastModified > TIMESTAMP '2023-01-01'
