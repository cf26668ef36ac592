WITH rebuilt AS (SELECT * FROM {{film_documents}} SEMI JOIN {{changed_films}} USING (id))
SELECT * FROM rebuilt UNION ALL SELECT * FROM movie_index ANTI JOIN rebuilt USING (id)
