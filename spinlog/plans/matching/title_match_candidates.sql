-- How many catalog entries each video's titles match, which shows where a title alone is ambiguous.
WITH entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, * FROM track_catalog
), patterns AS (
    SELECT DISTINCT media_item_id, unnest([primary_title, secondary_title]) AS title FROM stored_item_metadata
), candidates AS (
    SELECT DISTINCT media_item_id, entry, isrc, artist
    FROM patterns
    JOIN entries ON lower(track) LIKE regexp_replace(lower(title), '(?s)(\\.)|\\$', '\1', 'g') ESCAPE '\'
)
SELECT media_item_id, count(*) AS catalog_rows, count(DISTINCT isrc) AS isrc_count,
    count(DISTINCT artist) AS artist_count
FROM candidates GROUP BY media_item_id
