WITH linked AS (
    SELECT film_id AS id, role, person_id FROM {{film_credits}} WHERE role IN ('director', 'actor', 'writer')
), stored AS (
    SELECT id, role, entry.person.id AS person_id FROM {{_stored_people}} entry
)
SELECT *
FROM (
    SELECT *, 'added' AS change_type FROM (FROM linked EXCEPT FROM stored)
    UNION ALL SELECT *, 'removed' FROM (FROM stored EXCEPT FROM linked)
)
WHERE person_id IS NOT NULL AND id IN (SELECT id FROM film_work INTERSECT SELECT id FROM movie_index)
