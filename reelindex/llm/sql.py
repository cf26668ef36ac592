"""DuckDB reference queries for testing four of the jobs in ``queries``. Each reads from a ``documents`` view."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

BOILERPLATE_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(list) AS line, generate_subscripts(list, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS list FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS removed FROM trimmed
)
SELECT
    doc_id,
    count(line) AS n_lines,
    count(*) FILTER (removed) AS n_removed,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

SEEN_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT
        coalesce(lang, 'und') AS lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(t, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered
), grams AS (
    SELECT lang, unnest([words[start:start + size - 1] FOR start IN generate_series(1, len(words) - size + 1)]) AS gram
    FROM pieces, generate_series(1, 3) AS sizes (size)
), counts AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f FROM grams GROUP BY ALL
), candidates AS (
    SELECT lang, gram, f AS a FROM counts WHERE len(gram) > 1 AND f >= 10
), scored AS (
    SELECT c.lang, c.gram, a, l.f AS l, r.f AS r, (1000000 * a::HUGEINT * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM (SELECT *, unnest(generate_series(1, len(gram) - 1)) AS k FROM candidates) c
    JOIN counts l ON l.lang = c.lang AND l.gram = c.gram[:k]
    JOIN counts r ON r.lang = c.lang AND r.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
), containing AS (
    SELECT lang, unnest([gram[:2], gram[2:]]) AS part, a FROM candidates WHERE len(gram) = 3
), whole AS (
    SELECT s.*, array_to_string(gram, ' ') AS phrase
    FROM scored s ANTI JOIN containing c ON c.lang = s.lang AND c.part = s.gram AND 100 * c.a >= 50 * s.a
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM whole JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(gram) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
