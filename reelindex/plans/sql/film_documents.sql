SELECT
    id, imdb_rating, genres, title, description,
    directors_names, actors_names, writers_names, directors, actors, writers
FROM {{project_document}}
JOIN {{genre_names}} USING (id)
JOIN {{names_by_role}} USING (id)
JOIN {{people_by_role}} USING (id)
