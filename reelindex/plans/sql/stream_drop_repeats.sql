WITH RECURSIVE notices AS (
    SELECT *, row_number() OVER (PARTITION BY entity, id, updated_at ORDER BY received_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM change_feed WHERE entity IN ('film_work', 'person', 'genre') AND id IS NOT NULL)
), judged AS (
    SELECT *, true AS passed, received_at AS passed_at FROM notices WHERE turn = 1 OR updated_at IS NULL
    UNION ALL
    SELECT
        n.*,
        epoch_us(n.received_at) - epoch_us(j.passed_at) > 3600000000 AS is_new,
        if(is_new, n.received_at, j.passed_at)
    FROM judged j
    JOIN notices n ON n.entity = j.entity AND n.id = j.id AND n.updated_at = j.updated_at AND n.turn = j.turn + 1
)
SELECT change_id, entity, id, updated_at, received_at FROM judged WHERE passed
