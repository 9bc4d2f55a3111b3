-- uses: logged_reads, collection_fields
WITH split AS (
    SELECT call_id, resource_name,
           string_split(q_filter, if(contains(q_filter, ' AND '), ' AND ', ' OR ')) AS pieces
    FROM logged_reads
    WHERE q_filter <> ''
), numbered AS (
    SELECT call_id, resource_name, generate_subscripts(pieces, 1) AS n, unnest(pieces) AS piece
    FROM split
), cut AS (
    SELECT *,
           nullif(regexp_extract(piece, '[!<>]=|[=<>~]'), '') AS op,
           trim(substr(piece, 1, strpos(piece, op) - 1), ' ') AS field,
           trim(substr(piece, strpos(piece, op) + length(op)), ' ') AS quoted,
           if(quoted LIKE '"%"', quoted[2:-2], quoted) AS bare
    FROM numbered
)
SELECT call_id, n::INTEGER AS clause_no, field, op AS "operator",
       if(bare LIKE '''%''', bare[2:-2], bare) AS value,
       list_contains(filter_fields, field) IS TRUE AS allowed
FROM cut
LEFT JOIN collection_fields ON collection = resource_name
