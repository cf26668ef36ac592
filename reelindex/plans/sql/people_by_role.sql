SELECT
    film_id AS id,
    list(entry ORDER BY person_id NULLS LAST) FILTER (role = 'director') AS directors,
    list(entry ORDER BY person_id NULLS LAST) FILTER (role = 'actor') AS actors,
    list(entry ORDER BY person_id NULLS LAST) FILTER (role = 'writer') AS writers
FROM (SELECT DISTINCT film_id, role, person_id, {'id': person_id, 'name': full_name} AS entry FROM {{film_credits}})
GROUP BY film_id
