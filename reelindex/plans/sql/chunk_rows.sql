SELECT id, updated_at, ahead // 100 + 1 AS batch, (ahead % 100 + 1)::INT AS slot
FROM (SELECT *, row_number() OVER (ORDER BY updated_at NULLS LAST, id) - 1 AS ahead FROM {{affected_films}})
