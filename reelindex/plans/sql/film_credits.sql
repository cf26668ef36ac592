SELECT film.id AS film_id, title, role, person.id AS person_id, full_name
FROM film_work film
LEFT JOIN person_film_work credit ON credit.film_work_id = film.id
LEFT JOIN person ON person.id = credit.person_id
