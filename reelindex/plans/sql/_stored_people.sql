SELECT id, role, unnest(people) AS person, generate_subscripts(people, 1) AS place
FROM (
    SELECT id, 'director' AS role, directors AS people FROM movie_index
    UNION ALL SELECT id, 'actor', actors FROM movie_index
    UNION ALL SELECT id, 'writer', writers FROM movie_index
)
