-- uses: users_student
SELECT row_number() OVER (ORDER BY familyName, givenName, sourcedId) AS place,
       sourcedId, givenName, familyName, email
FROM users_student
WHERE familyName >= 'M' AND dateLastModified > TIMESTAMP '2024-01-01'
QUALIFY place BETWEEN 26 AND 125
