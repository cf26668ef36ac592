WITH sides AS (
    SELECT true AS is_stored, * FROM movie_index UNION ALL SELECT false, * FROM {{film_documents}}
), cells AS (
    UNPIVOT (SELECT is_stored, id, to_json([COLUMNS(* EXCLUDE (is_stored, id))]) FROM sides)
    ON COLUMNS(* EXCLUDE (is_stored, id)) INTO NAME field VALUE cell
), compared AS (
    SELECT
        id, field, bool_and(is_stored) AS orphan, NOT bool_or(is_stored) AS missing,
        count(DISTINCT CASE json_type(cell, '$[0]')
            WHEN 'ARRAY' THEN list_sort(list_distinct(json_extract(cell, '$[0][*]')))
            ELSE [cell]
        END) > 1 AS differs
    FROM cells
    GROUP BY id, field
)
SELECT
    id, CASE WHEN missing THEN 'missing' WHEN orphan THEN 'orphan' ELSE 'stale' END AS status,
    coalesce(list(field ORDER BY field) FILTER (differs), []) AS fields
FROM compared
WHERE missing OR orphan OR differs
GROUP BY ALL
