SELECT film.id AS film_id, title, genre.id AS genre_id, name
FROM film_work film
LEFT JOIN genre_film_work tag ON tag.film_work_id = film.id
LEFT JOIN genre ON genre.id = tag.genre_id
