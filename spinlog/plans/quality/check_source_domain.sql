-- Dimension rows whose source is none of the known ones.
SELECT 'stored_playlists' AS table_name, id, source, source_id
FROM stored_playlists WHERE source NOT IN ('YOUTUBE', 'SPOTIFY')
UNION ALL
SELECT 'stored_users' AS table_name, id, source, source_id
FROM stored_users WHERE source NOT IN ('YOUTUBE', 'SPOTIFY')
UNION ALL
SELECT 'stored_media_items' AS table_name, id, source, source_id
FROM stored_media_items WHERE source NOT IN ('YOUTUBE', 'SPOTIFY')
