SELECT * REPLACE (
    coalesce(description, 'Description in progress...') AS description,
    coalesce(directors_names, []) AS directors_names,
    coalesce(actors_names, []) AS actors_names,
    coalesce(writers_names, []) AS writers_names
)
FROM movie_index
