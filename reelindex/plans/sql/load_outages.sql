WITH attempts AS (
    SELECT DISTINCT * EXCLUDE (body), coalesce(http_status = 429 OR http_status >= 500, true) AS down
    FROM bulk_responses
), runs AS (
    SELECT *, count(*) FILTER (NOT down) OVER (ORDER BY sent_at, response_id) AS run FROM attempts
)
SELECT
    first(response_id ORDER BY sent_at, response_id) AS first_response_id,
    min(sent_at) AS started_at, max(sent_at) AS ended_at,
    count(*) AS attempts, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id)
        FILTER (request_id NOT IN (SELECT request_id FROM attempts WHERE http_status < 400)) AS lost_requests
FROM runs
WHERE down
GROUP BY run
