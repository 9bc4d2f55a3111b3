-- uses: seats, user_roles
SELECT s.user_id, school_id, s.role, count(*) AS enrollments
FROM seats s
ANTI JOIN user_roles r ON r.user_id = s.user_id AND r.org_sourced_id = md5(school_id::VARCHAR)
GROUP BY ALL
