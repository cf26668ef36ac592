WITH careers AS (
    SELECT person_id, id AS film_id, title, if(isfinite(rating), rating, NULL) AS score, list(role) AS roles
    FROM person_film_work JOIN film_work ON id = film_work_id
    WHERE role IN ('director', 'actor', 'writer')
    GROUP BY ALL
)
SELECT
    id, full_name,
    count(*) FILTER (list_contains(roles, 'director')) AS directed,
    count(*) FILTER (list_contains(roles, 'actor')) AS acted,
    count(*) FILTER (list_contains(roles, 'writer')) AS wrote,
    coalesce(
        list({'id': film_id, 'title': title, 'imdb_rating': score} ORDER BY score DESC NULLS LAST, film_id)
            FILTER (film_id IS NOT NULL),
        []
    )[:10] AS top_films
FROM person LEFT JOIN careers ON person_id = id
GROUP BY id, full_name
