-- uses: users
SELECT user_id, entry.org.sourcedId AS org_sourced_id, entry.role AS role,
       min(entry.roleType) AS role_type
FROM (SELECT sourcedId AS user_id, unnest(roles) AS entry FROM users)
GROUP BY ALL
