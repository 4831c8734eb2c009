-- Merge the stored videos that were numbered twice, and count the log rows moved from each retired id.
WITH retired AS (
    SELECT id AS retired_id, min(id) OVER (PARTITION BY source, source_id) AS kept_id
    FROM stored_media_items WHERE source IS NOT NULL AND source_id IS NOT NULL
    QUALIFY id <> kept_id
)
SELECT *, (SELECT count(*) FROM stored_positions WHERE media_item_id = retired_id) AS position_rows,
    (SELECT count(*) FROM stored_item_metadata WHERE media_item_id = retired_id) AS metadata_rows
FROM retired
