-- Write the feed's eight tables as CSV, and count what the files hold for each natural key.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), playlist_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, playlist_name DESC, artwork_url DESC, channel_id DESC, num_videos DESC
    ) = 1
), playlist_metadata_log AS (
    SELECT * FROM playlist_metadata_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR playlist_name IS DISTINCT FROM lag(playlist_name) OVER history
        OR artwork_url IS DISTINCT FROM lag(artwork_url) OVER history
        OR channel_id IS DISTINCT FROM lag(channel_id) OVER history
        OR num_videos IS DISTINCT FROM lag(num_videos) OVER history
), playlist_plays_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), playlist_plays_log AS (
    SELECT * FROM playlist_plays_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
), playlist_positions_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), playlist_positions_log AS (
    SELECT * FROM playlist_positions_log_periods
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
), media_item_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY video_id, day
        ORDER BY timestp DESC, title DESC, track_title DESC, artist_name DESC, image_url DESC
    ) = 1
), media_item_metadata_log AS (
    SELECT * FROM media_item_metadata_log_periods
    WINDOW history AS (PARTITION BY video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR title IS DISTINCT FROM lag(title) OVER history
        OR track_title IS DISTINCT FROM lag(track_title) OVER history
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER history
        OR image_url IS DISTINCT FROM lag(image_url) OVER history
)
SELECT 'playlist_metadata_log' AS table_name, playlist_id AS natural_key, count(*) AS row_count,
    min(timestp) AS first_logged, max(timestp) AS last_logged
FROM playlist_metadata_log GROUP BY ALL
UNION ALL
SELECT 'playlist_plays_log' AS table_name, playlist_id AS natural_key, count(*) AS row_count,
    min(timestp) AS first_logged, max(timestp) AS last_logged
FROM playlist_plays_log GROUP BY ALL
UNION ALL
SELECT 'playlist_positions_log' AS table_name, playlist_id AS natural_key, count(*) AS row_count,
    min(timestp) AS first_logged, max(timestp) AS last_logged
FROM playlist_positions_log GROUP BY ALL
UNION ALL
SELECT 'media_item_metadata_log' AS table_name, video_id AS natural_key, count(*) AS row_count,
    min(timestp) AS first_logged, max(timestp) AS last_logged
FROM media_item_metadata_log GROUP BY ALL
UNION ALL
SELECT DISTINCT 'playlists', playlist_id, 1, NULL, NULL FROM playlist_feed WHERE playlist_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'users', channel_id, 1, NULL, NULL FROM playlist_feed WHERE channel_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'media_items', video_id, 1, NULL, NULL FROM playlist_feed WHERE video_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'artists', artist_name, 1, NULL, NULL FROM playlist_feed WHERE artist_name IS NOT NULL
