SELECT id, updated_at FROM {{resume_changes}} WHERE entity = 'film_work'
