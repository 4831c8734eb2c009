-- Export the stored video metadata log as CSV, and read it back under the database's column names.
SELECT media_item_id, ingest_timestamp, nullif(primary_title, '') AS primary_title,
    nullif(secondary_title, '') AS secondary_title, artist_id, nullif(media_cover_url, '') AS cover_url
FROM stored_item_metadata
