-- uses: users_student
SELECT row_number() OVER (ORDER BY familyName COLLATE en, givenName COLLATE en, sourcedId) AS place,
       (place - 1) // 100 * 100 AS page_offset,
       sourcedId, givenName, familyName
FROM users_student
WHERE familyName COLLATE en >= 'd' AND familyName COLLATE en < 'P'
