-- Every stored title version with the catalog tracks that it matches, for catalog artists that are known.
WITH titled AS MATERIALIZED (
    SELECT c.artist, c.track, m.secondary_title, m.primary_title
    FROM stored_media_items i
    JOIN stored_item_metadata m ON m.media_item_id = i.id
    JOIN track_catalog c
        ON lower(c.track) LIKE regexp_replace(lower(m.secondary_title), '(?s)(\\.)|\\$', '\1', 'g') ESCAPE '\'
        OR lower(c.track) LIKE regexp_replace(lower(m.primary_title), '(?s)(\\.)|\\$', '\1', 'g') ESCAPE '\'
)
SELECT artist, name, track, secondary_title, primary_title
FROM titled
JOIN stored_artists ON lower(name) LIKE regexp_replace(lower(artist), '(?s)(\\.)|\\$', '\1', 'g') ESCAPE '\'
