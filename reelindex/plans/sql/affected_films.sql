SELECT
    f.id, f.updated_at,
    bool_or(entity = 'film_work') AS film_changed,
    count(*) FILTER (entity = 'person') AS changed_persons,
    count(*) FILTER (entity = 'genre') AS changed_genres
FROM film_work f JOIN {{_rebuild_causes}} ON film_id = f.id
GROUP BY f.id, f.updated_at
