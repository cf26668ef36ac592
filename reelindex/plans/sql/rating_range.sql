SELECT search_id, id, imdb_rating
FROM search_requests
JOIN movie_index
    ON imdb_rating::FLOAT BETWEEN coalesce(min_rating, '-inf')::FLOAT AND coalesce(max_rating, 'inf')::FLOAT
WHERE kind = 'range' AND isfinite(imdb_rating) AND isnan(max_rating) IS NOT TRUE
