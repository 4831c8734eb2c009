-- Catalog codes that are malformed or stand for several songs, either of which spoils a match.
WITH codes AS (
    SELECT replace(replace(upper(isrc), '-', ''), ' ', '') AS code, count(*) AS row_count,
        count(DISTINCT (lower(trim(track, ' ')), lower(trim(artist, ' ')))) AS songs
    FROM track_catalog WHERE isrc IS NOT NULL GROUP BY code
)
SELECT code, CASE
    WHEN NOT regexp_full_match(code, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}') THEN 'malformed'
    WHEN songs > 1 THEN 'conflict'
END AS problem, row_count, songs
FROM codes WHERE problem IS NOT NULL
