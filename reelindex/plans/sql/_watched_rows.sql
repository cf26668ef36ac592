SELECT 'film_work' AS entity, id, updated_at FROM film_work
UNION ALL SELECT 'person', id, updated_at FROM person
UNION ALL SELECT 'genre', id, updated_at FROM genre
