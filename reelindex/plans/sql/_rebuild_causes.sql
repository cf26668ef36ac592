SELECT entity, id, updated_at, film_id
FROM {{resume_changes}} JOIN {{_film_links}} USING (entity, id)
