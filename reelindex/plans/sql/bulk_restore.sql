SELECT 'movies' AS index_name, * REPLACE (if(isfinite(imdb_rating), imdb_rating, NULL) AS imdb_rating)
FROM movie_index
