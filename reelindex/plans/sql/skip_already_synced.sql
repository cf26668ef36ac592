SELECT
    f.id, f.updated_at,
    ['person', 'genre', 'film'][min(list_position(['person', 'genre', 'film_work'], entity))] AS handled_in,
    (count(DISTINCT entity) - 1)::INT AS skipped
FROM film_work f JOIN {{_rebuild_causes}} ON film_id = f.id
GROUP BY f.id, f.updated_at
