SELECT
    change_id, entity, id, updated_at,
    max(updated_at) OVER earlier_polls AS mark,
    epoch_us(mark) - epoch_us(updated_at) AS behind_micros
FROM {{_dated_notices}}
WINDOW earlier_polls AS (
    PARTITION BY entity ORDER BY floor(epoch(received_at) / 30) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY updated_at <= mark
