SELECT *
FROM (
    SELECT 'film_work' AS entity, id, id AS film_id FROM film_work
    UNION SELECT 'person', person_id, film_work_id FROM person_film_work
    UNION SELECT 'genre', genre_id, film_work_id FROM genre_film_work
)
WHERE film_id IN (SELECT id FROM film_work)
