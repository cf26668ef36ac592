WITH credits AS (
    SELECT
        count(*) AS checked_rows,
        count(*) - count(*) FILTER (film_work_id IN (SELECT id FROM film_work)) AS credit_no_film,
        count(*) - count(*) FILTER (person_id IN (SELECT id FROM person)) AS credit_no_person,
        count(*) - count(*) FILTER (role IN ('director', 'actor', 'writer')) AS credit_other_role,
        count(*) - count(DISTINCT (film_work_id, person_id, role)) AS credit_repeated
    FROM person_film_work
), tags AS (
    SELECT
        count(*) AS checked_rows,
        count(*) - count(*) FILTER (film_work_id IN (SELECT id FROM film_work)) AS tag_no_film,
        count(*) - count(*) FILTER (genre_id IN (SELECT id FROM genre)) AS tag_no_genre,
        count(*) - count(DISTINCT (film_work_id, genre_id)) AS tag_repeated
    FROM genre_film_work
), films AS (
    SELECT
        count(*) AS checked_rows,
        count(*) - count(*) FILTER (id IN (SELECT film_work_id FROM person_film_work)) AS film_no_credit,
        count(*) - count(*) FILTER (id IN (SELECT film_work_id FROM genre_film_work)) AS film_no_tag,
        count(*) - count(updated_at) AS film_no_time
    FROM film_work
)
SELECT check_name, checked_rows, failing_rows
FROM (
    UNPIVOT (
        FROM credits
        UNION ALL BY NAME FROM tags
        UNION ALL BY NAME FROM films
        UNION ALL BY NAME SELECT count(*) AS checked_rows, count(*) - count(updated_at) AS person_no_time FROM person
        UNION ALL BY NAME SELECT count(*) AS checked_rows, count(*) - count(updated_at) AS genre_no_time FROM genre
    ) ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failing_rows
)
