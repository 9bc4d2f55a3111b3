-- uses: classes
SELECT row_number() OVER (ORDER BY title DESC, location DESC NULLS FIRST, sourcedId) AS place,
       sourcedId, title, location
FROM classes
QUALIFY place <= 100
