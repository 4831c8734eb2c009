-- Export the catalog as CSV, load that into an empty database, and read ``isrc_lookup`` back.
SELECT nullif(track, '') AS track, nullif(artist, '') AS artist, nullif(isrc, '') AS isrc FROM track_catalog
