-- uses: enrollments
SELECT sourcedId, role, beginDate, endDate, dateLastModified
FROM enrollments
WHERE beginDate BETWEEN '2025-01-01' AND '2025-01-31'
