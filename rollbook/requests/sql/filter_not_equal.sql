-- uses: classes
SELECT sourcedId, title, classCode, location
FROM classes
WHERE location <> 'Online'
