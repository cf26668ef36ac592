WITH synced AS {{sync_stream}}
SELECT * FROM (
    WITH movie_index AS (SELECT * FROM synced)
    SELECT * FROM {{keyword_filter}} UNION ALL BY NAME SELECT * FROM {{rating_range}}
)
