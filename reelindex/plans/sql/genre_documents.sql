WITH tagged AS (
    SELECT DISTINCT genre_id, film_work_id, if(isfinite(rating), rating, NULL) AS score
    FROM genre_film_work JOIN film_work ON id = film_work_id
), appearances AS (
    SELECT genre_id, person_id, full_name, count(DISTINCT film_work_id) AS films
    FROM tagged JOIN person_film_work USING (film_work_id) JOIN person ON id = person_id
    WHERE role = 'actor'
    GROUP BY ALL
), casts AS (
    SELECT genre_id, list({'id': person_id, 'name': full_name} ORDER BY films DESC, person_id) AS actors
    FROM appearances
    GROUP BY genre_id
), totals AS (
    SELECT
        genre_id, count(*) AS films, avg(score) AS mean_rating,
        list(film_work_id ORDER BY score DESC, film_work_id) FILTER (score IS NOT NULL) AS best
    FROM tagged
    GROUP BY genre_id
)
SELECT
    id, name, coalesce(films, 0) AS films, mean_rating,
    coalesce(best[:10], []) AS top_films, coalesce(actors[:10], []) AS top_actors
FROM genre LEFT JOIN totals ON totals.genre_id = id LEFT JOIN casts ON casts.genre_id = id
