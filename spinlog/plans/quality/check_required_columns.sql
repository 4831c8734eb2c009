-- Count the nulls in every required column, and set the rows that have one aside.
WITH counts (table_name, column_name, row_count, filled) AS (
    SELECT 'stored_playlists', 'source', count(*), count(source) FROM stored_playlists
    UNION ALL
    SELECT 'stored_playlists', 'source_id', count(*), count(source_id) FROM stored_playlists
    UNION ALL
    SELECT 'stored_users', 'source', count(*), count(source) FROM stored_users
    UNION ALL
    SELECT 'stored_users', 'source_id', count(*), count(source_id) FROM stored_users
    UNION ALL
    SELECT 'stored_media_items', 'source', count(*), count(source) FROM stored_media_items
    UNION ALL
    SELECT 'stored_media_items', 'source_id', count(*), count(source_id) FROM stored_media_items
    UNION ALL
    SELECT 'stored_artists', 'name', count(*), count(name) FROM stored_artists
    UNION ALL
    SELECT 'stored_playlist_metadata', 'playlist_id', count(*), count(playlist_id) FROM stored_playlist_metadata
    UNION ALL
    SELECT 'stored_playlist_metadata', 'ingest_timestamp', count(*), count(ingest_timestamp)
    FROM stored_playlist_metadata
    UNION ALL
    SELECT 'stored_plays', 'playlist_id', count(*), count(playlist_id) FROM stored_plays
    UNION ALL
    SELECT 'stored_plays', 'ingest_timestamp', count(*), count(ingest_timestamp) FROM stored_plays
    UNION ALL
    SELECT 'stored_positions', 'playlist_id', count(*), count(playlist_id) FROM stored_positions
    UNION ALL
    SELECT 'stored_positions', 'media_item_id', count(*), count(media_item_id) FROM stored_positions
    UNION ALL
    SELECT 'stored_positions', 'ingest_timestamp', count(*), count(ingest_timestamp) FROM stored_positions
    UNION ALL
    SELECT 'stored_item_metadata', 'media_item_id', count(*), count(media_item_id) FROM stored_item_metadata
    UNION ALL
    SELECT 'stored_item_metadata', 'ingest_timestamp', count(*), count(ingest_timestamp) FROM stored_item_metadata
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed FROM counts
