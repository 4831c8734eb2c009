-- Each stored playlist's latest known name, cover, owner, length and plays.
WITH described AS (
    SELECT * FROM stored_playlist_metadata
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id
        ORDER BY ingest_timestamp DESC, playlist_name DESC, cover_url DESC, user_id DESC, num_media_items DESC
    ) = 1
), played AS (
    SELECT * FROM stored_plays
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id
        ORDER BY ingest_timestamp DESC, plays DESC
    ) = 1
)
SELECT p.id AS playlist_id, p.source_id, playlist_name, cover_url, user_id, u.source_id AS owner_source_id,
    num_media_items, plays, greatest(d.ingest_timestamp, n.ingest_timestamp) AS last_change
FROM stored_playlists p
LEFT JOIN described d ON d.playlist_id = p.id
LEFT JOIN played n ON n.playlist_id = p.id
LEFT JOIN stored_users u ON u.id = d.user_id
