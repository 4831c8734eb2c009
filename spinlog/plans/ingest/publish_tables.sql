-- Export the stored tables, publish them to an empty database, and count loaded and rejected rows.
WITH playlists AS (
    SELECT min(id) AS id FROM stored_playlists
    WHERE source IN ('YOUTUBE', 'SPOTIFY') AND source_id IS NOT NULL GROUP BY source, source_id
), users AS (
    SELECT min(id) AS id FROM stored_users
    WHERE source IN ('YOUTUBE', 'SPOTIFY') AND source_id IS NOT NULL GROUP BY source, source_id
), media_items AS (
    SELECT min(id) AS id FROM stored_media_items
    WHERE source IN ('YOUTUBE', 'SPOTIFY') AND source_id IS NOT NULL GROUP BY source, source_id
), artists AS (
    SELECT min(id) AS id FROM stored_artists
    WHERE name IS NOT NULL GROUP BY name
), counts (table_name, loaded_rows, total) AS (
    SELECT 'stored_playlists', (SELECT count(*) FROM playlists), count(*) FROM stored_playlists
    UNION ALL
    SELECT 'stored_users', (SELECT count(*) FROM users), count(*) FROM stored_users
    UNION ALL
    SELECT 'stored_media_items', (SELECT count(*) FROM media_items), count(*) FROM stored_media_items
    UNION ALL
    SELECT 'stored_artists', (SELECT count(*) FROM artists), count(*) FROM stored_artists
    UNION ALL
    SELECT 'stored_playlist_metadata', count(DISTINCT (playlist_id, ingest_timestamp)) FILTER (
        playlist_id IN (FROM playlists)
        AND (user_id IS NULL OR user_id IN (FROM users))
    ), count(*) FROM stored_playlist_metadata
    UNION ALL
    SELECT 'stored_plays', count(DISTINCT (playlist_id, ingest_timestamp)) FILTER (
        playlist_id IN (FROM playlists)
    ), count(*) FROM stored_plays
    UNION ALL
    SELECT 'stored_positions', count(DISTINCT (playlist_id, media_item_id, ingest_timestamp)) FILTER (
        playlist_id IN (FROM playlists)
        AND media_item_id IN (FROM media_items)
    ), count(*) FROM stored_positions
    UNION ALL
    SELECT 'stored_item_metadata', count(DISTINCT (media_item_id, ingest_timestamp)) FILTER (
        media_item_id IN (FROM media_items)
        AND (artist_id IS NULL OR artist_id IN (FROM artists))
    ), count(*) FROM stored_item_metadata
)
SELECT table_name, loaded_rows, total - loaded_rows AS rejected_rows FROM counts
