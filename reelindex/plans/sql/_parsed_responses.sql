SELECT DISTINCT *, CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN body::JSON END AS parsed
FROM bulk_responses
