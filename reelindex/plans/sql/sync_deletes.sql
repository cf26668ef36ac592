WITH outdated AS (
    SELECT id FROM {{_stored_people}} entry
    WHERE entry.person.id IS NOT NULL AND entry.person.id NOT IN (SELECT id FROM person)
    UNION
    SELECT id FROM (SELECT id, unnest(genres) AS name FROM movie_index) ANTI JOIN genre USING (name)
    WHERE name IS NOT NULL
)
SELECT *, true AS rebuilt FROM {{film_documents}} SEMI JOIN outdated USING (id)
UNION ALL
SELECT *, false FROM movie_index WHERE id IN (SELECT id FROM film_work EXCEPT SELECT id FROM outdated)
