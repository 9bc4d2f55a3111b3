SELECT DISTINCT * FROM api_calls WHERE http_method = 'GET'
