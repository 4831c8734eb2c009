-- The days on which a playlist's name, cover, owner or length changed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, playlist_name DESC, artwork_url DESC, channel_id DESC, num_videos DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR playlist_name IS DISTINCT FROM lag(playlist_name) OVER history
        OR artwork_url IS DISTINCT FROM lag(artwork_url) OVER history
        OR channel_id IS DISTINCT FROM lag(channel_id) OVER history
        OR num_videos IS DISTINCT FROM lag(num_videos) OVER history
)
SELECT playlist_id, timestp AS ingest_timestamp, playlist_name, artwork_url AS cover_url, channel_id,
    num_videos AS num_media_items
FROM log
