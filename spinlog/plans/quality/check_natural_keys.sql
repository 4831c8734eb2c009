-- Natural keys that stand under more than one id.
SELECT 'stored_playlists' AS table_name, source, source_id AS natural_key,
    count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM stored_playlists WHERE source IS NOT NULL AND source_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_users' AS table_name, source, source_id AS natural_key,
    count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM stored_users WHERE source IS NOT NULL AND source_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_media_items' AS table_name, source, source_id AS natural_key,
    count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM stored_media_items WHERE source IS NOT NULL AND source_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_artists', NULL, name, count(*), min(id), max(id)
FROM stored_artists WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
