SELECT entity, (ahead // 100 + 1)::INT AS page, (ahead % 100 + 1)::INT AS position, id, updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) - 1 AS ahead
    FROM {{resume_changes}}
    WHERE entity IN ('film_work', 'person') AND updated_at IS NOT NULL
)
WHERE ahead < 200
