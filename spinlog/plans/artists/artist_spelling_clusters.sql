-- Stored artists grouped by chains of one-letter misspellings.
WITH RECURSIVE spelled AS (
    SELECT id, regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g') AS spelling FROM stored_artists
), measured AS (
    -- DuckDB counts edits in bytes, so each pair is first respelled in one-byte characters.
    SELECT a.id AS a, b.id AS b, least(length(a.spelling), length(b.spelling)) AS shorter,
        array_to_string(list_distinct(string_split(a.spelling || b.spelling, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes,
        levenshtein(translate(a.spelling, alphabet, bytes), translate(b.spelling, alphabet, bytes))::INTEGER AS distance
    FROM spelled a JOIN spelled b ON abs(length(a.spelling) - length(b.spelling)) <= 1
), links AS MATERIALIZED (
    SELECT a, b FROM measured WHERE (distance = 0 AND shorter > 0) OR (distance = 1 AND shorter >= 8)
), reach (id, other) AS (
    SELECT id, id FROM stored_artists
    UNION
    SELECT id, b FROM reach JOIN links ON a = other
)
SELECT id AS artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
