WITH entries AS (
    SELECT
        entry.id, role, place, entry.person IS NULL AS is_gap, entry.person.id AS person_id,
        known.id IS NOT NULL AND entry.person.name IS DISTINCT FROM full_name AS outdated,
        if(outdated, full_name, entry.person.name) AS name
    FROM {{_stored_people}} entry LEFT JOIN person known ON known.id = entry.person.id
), patched AS (
    SELECT
        id, role, count(*) FILTER (outdated) AS renamed,
        list(if(is_gap, NULL, {'id': person_id, 'name': name}) ORDER BY place) AS people,
        list(DISTINCT name ORDER BY name NULLS LAST) AS names
    FROM entries
    GROUP BY id, role
    HAVING bool_or(outdated)
)
SELECT
    stored.* REPLACE (
        coalesce(d.names, directors_names) AS directors_names, coalesce(d.people, directors) AS directors,
        coalesce(a.names, actors_names) AS actors_names, coalesce(a.people, actors) AS actors,
        coalesce(w.names, writers_names) AS writers_names, coalesce(w.people, writers) AS writers
    ),
    list_sum([d.renamed, a.renamed, w.renamed])::INT AS renamed
FROM movie_index stored
LEFT JOIN patched d ON d.id = stored.id AND d.role = 'director'
LEFT JOIN patched a ON a.id = stored.id AND a.role = 'actor'
LEFT JOIN patched w ON w.id = stored.id AND w.role = 'writer'
WHERE coalesce(d.id, a.id, w.id) IS NOT NULL
