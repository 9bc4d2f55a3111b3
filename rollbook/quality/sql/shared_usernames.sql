-- uses: users
SELECT lower(trim(username, ' ')) AS login, count(DISTINCT sourcedId) AS user_count,
       list_sort(list(DISTINCT sourcedId)) AS user_ids
FROM users
WHERE login <> ''
GROUP BY login
HAVING user_count > 1
