-- uses: users, named_people
SELECT user_id, email, count(DISTINCT r.usi) AS suppressed_by, bool_or(r.usi = p.usi) AS by_self
FROM users
JOIN named_people p ON user_id = sourcedId
JOIN person_records r ON lower(trim(email_address, ' ')) = lower(trim(email, ' '))
WHERE kind IN ('studentEmail', 'staffEmail', 'contactEmail') AND do_not_publish
  AND trim(email, ' ') <> ''
GROUP BY user_id, email
