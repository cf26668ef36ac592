SELECT genre, count(DISTINCT id) AS documents
FROM (SELECT id, unnest(genres) AS genre FROM movie_index)
WHERE genre IS NOT NULL
GROUP BY genre
