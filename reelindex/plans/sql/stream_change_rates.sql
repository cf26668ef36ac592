SELECT
    entity, to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS hour_start,
    count(*) AS notices, count(DISTINCT id) AS distinct_ids,
    count(*) FILTER (delay > 30000000) AS slow_notices, max(delay) AS max_delay_micros
FROM {{_dated_notices}}
GROUP BY ALL
