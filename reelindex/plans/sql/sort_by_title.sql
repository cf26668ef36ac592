SELECT row_number() OVER (ORDER BY title NULLS LAST, id) AS position, id, title FROM movie_index
