-- An audit trail of the stored playlists' renames, new covers, new owners and changes of length.
WITH kept AS (
    SELECT * FROM stored_playlist_metadata
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp
        ORDER BY ingest_timestamp DESC, playlist_name DESC, cover_url DESC, user_id DESC, num_media_items DESC
    ) = 1
), cells AS (
    SELECT playlist_id, ingest_timestamp, unnest(['playlist_name', 'cover_url', 'user_id', 'num_media_items']) AS field,
        unnest([playlist_name, cover_url, user_id::VARCHAR, num_media_items::VARCHAR]) AS new_value
    FROM kept
)
SELECT playlist_id, ingest_timestamp, field, lag(new_value) OVER history AS old_value, new_value,
    row_number() OVER (PARTITION BY playlist_id, field, new_value ORDER BY ingest_timestamp) > 1 AS seen_before
FROM cells
WINDOW history AS (PARTITION BY playlist_id, field ORDER BY ingest_timestamp)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
