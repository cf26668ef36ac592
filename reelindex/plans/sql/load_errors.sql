SELECT response_id, item_no, request_id, doc_id, status, error_type, reason
FROM {{_response_items}}
WHERE has_error
UNION ALL
SELECT
    response_id, 0, request_id, NULL, http_status,
    CASE
        WHEN http_status IS NULL THEN 'connection_lost'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'unreadable_body'
    END,
    NULL
FROM {{_parsed_responses}}
WHERE http_status IS NULL OR http_status >= 400 OR parsed IS NULL
