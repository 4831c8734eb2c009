-- Log keys that several rows hold, telling plain copies from rows that disagree.
SELECT 'stored_playlist_metadata' AS table_name, playlist_id, NULL::BIGINT AS media_item_id, ingest_timestamp,
    count(*) AS row_count, count(DISTINCT entry) AS variants
FROM stored_playlist_metadata entry GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_plays' AS table_name, playlist_id, NULL::BIGINT AS media_item_id, ingest_timestamp,
    count(*) AS row_count, count(DISTINCT entry) AS variants
FROM stored_plays entry GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_positions' AS table_name, playlist_id, media_item_id, ingest_timestamp,
    count(*) AS row_count, count(DISTINCT entry) AS variants
FROM stored_positions entry GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'stored_item_metadata' AS table_name, NULL::BIGINT AS playlist_id, media_item_id, ingest_timestamp,
    count(*) AS row_count, count(DISTINCT entry) AS variants
FROM stored_item_metadata entry GROUP BY ALL HAVING count(*) > 1
