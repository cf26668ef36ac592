WITH RECURSIVE credits AS (
    SELECT DISTINCT p.id, film_work_id, nullif(regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g'), '') AS name
    FROM person p JOIN person_film_work ON person_id = p.id
    WHERE film_work_id IN (SELECT id FROM film_work)
), duplicates AS (
    SELECT DISTINCT a.id, b.id AS other FROM credits a JOIN credits b USING (film_work_id, name) WHERE a.id <> b.id
), reached AS (
    SELECT id, other FROM duplicates
    UNION
    SELECT r.id, d.other FROM reached r JOIN duplicates d ON d.id = r.other
), sizes AS (
    SELECT id, count(*) AS films FROM credits GROUP BY id
), merged AS (
    SELECT r.id, first(other ORDER BY films DESC, other) AS kept_id, count(DISTINCT film_work_id) AS merged_films
    FROM reached r JOIN sizes s ON s.id = other JOIN credits c ON c.id = other
    GROUP BY r.id
)
SELECT id, full_name, kept_id, films, merged_films FROM merged JOIN sizes USING (id) JOIN person USING (id)
