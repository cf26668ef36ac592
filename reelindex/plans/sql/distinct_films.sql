SELECT * FROM {{films_by_changed_persons}} UNION SELECT * FROM {{films_by_changed_genres}}
