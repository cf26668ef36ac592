SELECT entity, id, updated_at
FROM {{_watched_rows}} JOIN {{_marks}} USING (entity)
WHERE mark IS NULL OR updated_at > mark
