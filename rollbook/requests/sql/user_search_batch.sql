-- uses: logged_reads, request_filter_clauses, users
WITH searches AS (
    SELECT call_id, resource_name, if(contains(q_filter, ' OR '), 1, count(*)) AS needed
    FROM logged_reads JOIN request_filter_clauses USING (call_id)
    WHERE resource_name IN ('users', 'students', 'teachers') AND resource_id IS NULL
      AND NOT (contains(q_filter, ' AND ') AND contains(q_filter, ' OR '))
    GROUP BY call_id, resource_name, q_filter
    HAVING count(*) = count(*) FILTER (
        "operator" = '='
        AND field IN ('identifier', 'username', 'email', 'givenName', 'familyName'))
), facts AS (
    FROM (SELECT row_number() OVER () AS row_no, sourcedId, role,
                 identifier, username, email, givenName, familyName
          FROM users)
    UNPIVOT (value FOR field IN (identifier, username, email, givenName, familyName))
), matches AS (
    SELECT call_id, sourcedId
    FROM searches JOIN request_filter_clauses USING (call_id) JOIN facts USING (field, value)
    WHERE resource_name IN ('users', role || 's')
    GROUP BY call_id, needed, row_no, sourcedId
    HAVING count(*) >= needed
)
SELECT call_id, count(sourcedId) AS total_count, count(DISTINCT sourcedId) AS user_count,
       min(sourcedId) AS first_id
FROM searches LEFT JOIN matches USING (call_id)
GROUP BY call_id
