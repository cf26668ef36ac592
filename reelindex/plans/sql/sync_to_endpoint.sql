-- The third cycle finds changes only in a table that still has no mark, because all its rows are undated.
WITH sent AS (
    SELECT 2 AS "cycle", film_id AS id FROM {{_rebuild_causes}}
    UNION
    SELECT 3, film_id FROM {{_rebuild_causes}} JOIN {{high_water_mark}} USING (entity) WHERE new_mark IS NULL
)
SELECT
    "cycle",
    d.* REPLACE (if(isfinite(imdb_rating), imdb_rating, NULL) AS imdb_rating),
    if(title IS NULL, 400, 201) AS status,
    if(title IS NOT NULL AND description IS NULL, 2, 1) AS sends
FROM {{film_documents}} d JOIN sent USING (id)
