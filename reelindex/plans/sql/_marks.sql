WITH stored AS (
    SELECT mark_key, TRY_CAST(regexp_replace(mark_value, ' ([+-])', '\1') AS TIMESTAMPTZ) AS mark
    FROM sync_marks
    WHERE regexp_matches(mark_value, ':\d\d(\.\d+)? ?(Z|[+-]\d\d(:?\d\d)?)$')
)
SELECT entity, mark
FROM (
    VALUES ('film_work', 'films_last_update'), ('person', 'persons_last_update'), ('genre', 'genres_last_update')
) AS watched (entity, mark_key)
LEFT JOIN stored USING (mark_key)
