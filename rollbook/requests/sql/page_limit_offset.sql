-- uses: enrollments
SELECT row_number() OVER (ORDER BY sourcedId) AS place, sourcedId, status, beginDate
FROM enrollments
QUALIFY place BETWEEN 2001 AND 2100
