WITH crews AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size
    FROM (
        SELECT DISTINCT film_id, person_id FROM {{film_credits}}
        WHERE role IN ('director', 'actor', 'writer') AND person_id IS NOT NULL
    )
)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared, shared / (a.size + b.size - shared) AS similarity
FROM crews a JOIN crews b ON a.person_id = b.person_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING shared >= 3 AND similarity >= 0.5
