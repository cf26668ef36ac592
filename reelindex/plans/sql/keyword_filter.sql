SELECT DISTINCT search_id, id, title
FROM (SELECT *, unnest(field_values) AS wanted FROM search_requests WHERE kind = 'keyword')
JOIN movie_index ON CASE field_name
    WHEN 'id' THEN id = wanted
    WHEN 'title' THEN title = wanted
    WHEN 'genres' THEN list_contains(genres, wanted)
END
