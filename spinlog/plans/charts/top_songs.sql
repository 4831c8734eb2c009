-- The 100 videos with a known position in the most playlists, from the stored logs.
WITH placed AS (
    SELECT * FROM stored_positions
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, media_item_id
        ORDER BY ingest_timestamp DESC, position DESC
    ) = 1
), items AS (
    SELECT * FROM stored_item_metadata
    QUALIFY row_number() OVER (
        PARTITION BY media_item_id
        ORDER BY ingest_timestamp DESC, primary_title DESC, secondary_title DESC, artist_id DESC
    ) = 1
), standings AS (
    SELECT media_item_id, count(*) AS playlists, min(position) FILTER (position > 0) AS best_position
    FROM placed GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY playlists DESC, best_position NULLS LAST, media_item_id))::INTEGER AS rank,
    media_item_id, playlists, best_position, primary_title, name AS artist_name
FROM standings LEFT JOIN items USING (media_item_id) LEFT JOIN stored_artists ON id = artist_id
QUALIFY rank <= 100
