SELECT entity, mark AS old_mark, coalesce(max(updated_at), mark) AS new_mark, count(id) AS changed_rows
FROM {{_marks}} LEFT JOIN {{resume_changes}} USING (entity)
GROUP BY entity, mark
