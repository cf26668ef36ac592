SELECT
    film_id AS id,
    list(full_name ORDER BY full_name NULLS LAST) FILTER (role = 'director') AS directors_names,
    list(full_name ORDER BY full_name NULLS LAST) FILTER (role = 'actor') AS actors_names,
    list(full_name ORDER BY full_name NULLS LAST) FILTER (role = 'writer') AS writers_names
FROM (SELECT DISTINCT film_id, role, full_name FROM {{film_credits}})
GROUP BY film_id
