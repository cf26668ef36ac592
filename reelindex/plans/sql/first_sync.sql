SELECT * FROM {{film_documents}}
WHERE id IN (
    SELECT film_id
    FROM {{_watched_rows}} JOIN {{_film_links}} USING (entity, id)
    WHERE updated_at > TIMESTAMPTZ '2021-06-16 23:00:00+03:00'
)
