-- Ids in the logs that no dimension row has.
WITH orphans (table_name, column_name, missing_id, logged) AS (
    SELECT 'stored_playlist_metadata', 'playlist_id', playlist_id, ingest_timestamp
    FROM stored_playlist_metadata ANTI JOIN stored_playlists ON id = playlist_id
    UNION ALL
    SELECT 'stored_playlist_metadata', 'user_id', user_id, ingest_timestamp
    FROM stored_playlist_metadata ANTI JOIN stored_users ON id = user_id
    UNION ALL
    SELECT 'stored_plays', 'playlist_id', playlist_id, ingest_timestamp
    FROM stored_plays ANTI JOIN stored_playlists ON id = playlist_id
    UNION ALL
    SELECT 'stored_positions', 'playlist_id', playlist_id, ingest_timestamp
    FROM stored_positions ANTI JOIN stored_playlists ON id = playlist_id
    UNION ALL
    SELECT 'stored_positions', 'media_item_id', media_item_id, ingest_timestamp
    FROM stored_positions ANTI JOIN stored_media_items ON id = media_item_id
    UNION ALL
    SELECT 'stored_item_metadata', 'media_item_id', media_item_id, ingest_timestamp
    FROM stored_item_metadata ANTI JOIN stored_media_items ON id = media_item_id
    UNION ALL
    SELECT 'stored_item_metadata', 'artist_id', artist_id, ingest_timestamp
    FROM stored_item_metadata ANTI JOIN stored_artists ON id = artist_id
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(logged) AS first_logged
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
