SELECT
    pass_name,
    row_number() OVER (PARTITION BY pass_name ORDER BY updated_at NULLS LAST, id) AS position,
    id, updated_at
FROM (
    SELECT 'person' AS pass_name, * FROM {{films_by_changed_persons}}
    UNION ALL SELECT 'genre', * FROM {{films_by_changed_genres}}
)
