WITH RECURSIVE steps AS (
    SELECT child.org_id, above.org_id AS parent_id, above.org_type AS parent_type
    FROM education_orgs child
    JOIN education_orgs above ON above.org_id = CASE child.org_type
        WHEN 'school' THEN child.district_id
        WHEN 'district' THEN coalesce(child.parent_district_id, child.state_id) END
), walks AS (
    SELECT org_id, org_id AS ancestor_id, org_type AS ancestor_type, [org_id] AS visited
    FROM education_orgs
    UNION ALL
    SELECT w.org_id, parent_id, parent_type, list_append(visited, parent_id)
    FROM walks w JOIN steps s ON s.org_id = w.ancestor_id
    WHERE NOT list_contains(visited, parent_id)
)
SELECT org_id, ancestor_id, ancestor_type, (len(visited) - 1)::INTEGER AS depth
FROM walks
WHERE len(visited) > 1
