SELECT * FROM film_work WHERE id IN (SELECT film_id FROM {{_rebuild_causes}})
