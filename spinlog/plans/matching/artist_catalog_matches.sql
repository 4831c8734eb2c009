-- Which stored artists the catalog knows, and under how many spellings.
SELECT id AS artist_id, name, count(artist) AS catalog_rows, count(DISTINCT artist) AS spellings
FROM stored_artists
LEFT JOIN track_catalog ON lower(name) LIKE regexp_replace(lower(artist), '(?s)(\\.)|\\$', '\1', 'g') ESCAPE '\'
GROUP BY id, name
