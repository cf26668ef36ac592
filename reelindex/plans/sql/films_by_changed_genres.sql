SELECT id, updated_at FROM {{affected_films}} WHERE changed_genres > 0
