-- Every playlist's last known positions as 2024 began, with the titles of the time.
WITH placed AS (
    SELECT * FROM stored_positions
    WHERE ingest_timestamp <= TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, media_item_id
        ORDER BY ingest_timestamp DESC, position DESC
    ) = 1
), titled AS (
    SELECT * FROM stored_item_metadata
    WHERE ingest_timestamp <= TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY media_item_id
        ORDER BY ingest_timestamp DESC, primary_title DESC
    ) = 1
)
SELECT playlist_id, media_item_id, position, placed.ingest_timestamp AS since, primary_title
FROM placed LEFT JOIN titled USING (media_item_id)
