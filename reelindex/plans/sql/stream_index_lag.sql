SELECT
    change_id, id, received_at, min(sent_at) AS indexed_at,
    epoch_us(min(sent_at)) - epoch_us(received_at) AS lag_micros
FROM change_feed
LEFT JOIN (SELECT * FROM {{_response_items}} WHERE status IN (200, 201))
    ON doc_id = id AND sent_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
WHERE entity = 'film_work' AND id IS NOT NULL
GROUP BY change_id, id, received_at
