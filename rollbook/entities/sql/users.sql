-- uses: users_student, users_staff, users_parent
FROM users_student UNION ALL FROM users_staff UNION ALL FROM users_parent
