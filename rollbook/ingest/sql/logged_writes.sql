SELECT DISTINCT call_id, sent_at, http_method, resource_name, client_key, body,
       CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS payload
FROM api_calls
WHERE http_method = 'POST'
   OR (http_method = 'DELETE' AND resource_name = 'studentSectionAssociations')
