WITH items AS (
    SELECT response_id, request_id, sent_at, unnest(list) AS item, generate_subscripts(list, 1) AS item_no
    FROM (SELECT *, json_extract(parsed, '$.items[*]') AS list FROM {{_parsed_responses}} WHERE http_status < 400)
)
SELECT
    response_id, request_id, sent_at, item_no::INT AS item_no,
    if(json_type(item, '$.index._id') = 'VARCHAR', item ->> '$.index._id', NULL) AS doc_id,
    if(json_type(item, '$.index.status') LIKE '%BIGINT', TRY_CAST(item ->> '$.index.status' AS INT), NULL) AS status,
    json_type(item, '$.index.error') = 'OBJECT' AS has_error,
    if(json_type(item, '$.index.error.type') = 'VARCHAR', item ->> '$.index.error.type', NULL) AS error_type,
    if(json_type(item, '$.index.error.reason') = 'VARCHAR', item ->> '$.index.error.reason', NULL) AS reason
FROM items
