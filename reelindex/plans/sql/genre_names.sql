SELECT film_id AS id, list(name ORDER BY name NULLS LAST) AS genres
FROM (SELECT DISTINCT film_id, name FROM {{film_genres}})
GROUP BY film_id
