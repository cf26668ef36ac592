WITH causes AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS film_causes FROM {{_rebuild_causes}})
SELECT
    entity, id,
    count(film_id) AS films,
    count(*) FILTER (film_id IN (SELECT id FROM movie_index)) AS indexed_films,
    count(*) FILTER (film_causes = 1) AS sole_cause_films
FROM {{resume_changes}} LEFT JOIN causes USING (entity, id)
WHERE entity <> 'film_work'
GROUP BY entity, id
