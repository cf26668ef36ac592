SELECT DISTINCT *, epoch_us(received_at) - epoch_us(updated_at) AS delay
FROM change_feed
WHERE entity IN ('film_work', 'person', 'genre') AND updated_at IS NOT NULL
