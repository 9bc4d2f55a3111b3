-- uses: users
WITH ids AS (
    SELECT sourcedId, list(id ORDER BY id.type, id.identifier NULLS FIRST) AS pooled
    FROM (SELECT DISTINCT sourcedId, unnest(userIds) AS id FROM users)
    GROUP BY sourcedId
)
SELECT sourcedId, role, identifier, givenName, familyName,
       list_sort(list_distinct(list(email))) AS emails,
       list_sort(list_distinct(flatten(list(grades)))) AS grades,
       list_sort(list_distinct([x.org.sourcedId FOR x IN flatten(list(roles))])) AS org_ids,
       coalesce(any_value(pooled), []) AS userIds,
       count(*) AS source_rows
FROM users LEFT JOIN ids USING (sourcedId)
GROUP BY sourcedId, role, identifier, givenName, familyName
