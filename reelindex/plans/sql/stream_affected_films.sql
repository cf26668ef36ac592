SELECT
    film_id AS id, count(DISTINCT change_id) AS notices,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM change_feed JOIN {{_film_links}} USING (entity, id)
GROUP BY film_id
