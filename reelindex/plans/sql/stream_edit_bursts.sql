WITH edits AS (
    SELECT *, updated_at - lag(updated_at) OVER (PARTITION BY entity, id ORDER BY updated_at) AS gap
    FROM (SELECT DISTINCT entity, id, updated_at FROM {{_dated_notices}} WHERE id IS NOT NULL)
), numbered AS (
    SELECT
        *, count(*) FILTER (gap > INTERVAL 30 SECOND) OVER (PARTITION BY entity, id ORDER BY updated_at) AS burst
    FROM edits
)
SELECT entity, id, min(updated_at) AS first_edit, max(updated_at) AS last_edit, count(*) AS edits
FROM numbered
GROUP BY entity, id, burst
