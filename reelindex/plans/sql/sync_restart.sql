WITH first_run AS (
    SELECT entity, coalesce(max(updated_at) FILTER (updated_at <= TIMESTAMPTZ '2021-07-13 00:00:00Z'), mark) AS reached
    FROM {{_marks}} LEFT JOIN {{resume_changes}} USING (entity)
    GROUP BY entity, mark
), runs AS (
    SELECT film_id AS id, max(if(reached IS NULL OR updated_at > reached, 3, 1)) AS run
    FROM {{_rebuild_causes}} JOIN first_run USING (entity)
    GROUP BY film_id
)
SELECT documents.*, coalesce(run, 0) AS last_run FROM {{sync_cycle}} documents LEFT JOIN runs USING (id)
