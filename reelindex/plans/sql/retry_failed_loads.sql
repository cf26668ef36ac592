WITH latest AS (
    SELECT doc_id AS id, status AS last_status, sent_at AS failed_at
    FROM {{_response_items}}
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sent_at DESC, response_id DESC, item_no DESC) = 1
)
SELECT * FROM {{film_documents}} JOIN latest USING (id) WHERE last_status = 429 OR last_status >= 500
