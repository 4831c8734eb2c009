-- Merge the feed into eight empty tables week by week, and count each table's rows after every batch.
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', received_at)::DATE AS batch_week FROM playlist_feed
), so_far AS (
    SELECT * FROM weeks JOIN playlist_feed ON received_at < batch_week + 7
), used AS (
    SELECT *, timestp::DATE AS day
    FROM so_far
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), playlist_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY batch_week, playlist_id, day
        ORDER BY timestp DESC, playlist_name DESC, artwork_url DESC, channel_id DESC, num_videos DESC
    ) = 1
), playlist_metadata_log AS (
    SELECT * FROM playlist_metadata_log_periods
    WINDOW history AS (PARTITION BY batch_week, playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR playlist_name IS DISTINCT FROM lag(playlist_name) OVER history
        OR artwork_url IS DISTINCT FROM lag(artwork_url) OVER history
        OR channel_id IS DISTINCT FROM lag(channel_id) OVER history
        OR num_videos IS DISTINCT FROM lag(num_videos) OVER history
), playlist_plays_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY batch_week, playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), playlist_plays_log AS (
    SELECT * FROM playlist_plays_log_periods
    WINDOW history AS (PARTITION BY batch_week, playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
), playlist_positions_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY batch_week, playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), playlist_positions_log AS (
    SELECT * FROM playlist_positions_log_periods
    WINDOW history AS (PARTITION BY batch_week, playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
), media_item_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY batch_week, video_id, day
        ORDER BY timestp DESC, title DESC, track_title DESC, artist_name DESC, image_url DESC
    ) = 1
), media_item_metadata_log AS (
    SELECT * FROM media_item_metadata_log_periods
    WINDOW history AS (PARTITION BY batch_week, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR title IS DISTINCT FROM lag(title) OVER history
        OR track_title IS DISTINCT FROM lag(track_title) OVER history
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER history
        OR image_url IS DISTINCT FROM lag(image_url) OVER history
)
SELECT batch_week, 'playlist_metadata_log' AS table_name, count(timestp) AS row_count
FROM weeks LEFT JOIN playlist_metadata_log USING (batch_week) GROUP BY ALL
UNION ALL
SELECT batch_week, 'playlist_plays_log' AS table_name, count(timestp) AS row_count
FROM weeks LEFT JOIN playlist_plays_log USING (batch_week) GROUP BY ALL
UNION ALL
SELECT batch_week, 'playlist_positions_log' AS table_name, count(timestp) AS row_count
FROM weeks LEFT JOIN playlist_positions_log USING (batch_week) GROUP BY ALL
UNION ALL
SELECT batch_week, 'media_item_metadata_log' AS table_name, count(timestp) AS row_count
FROM weeks LEFT JOIN media_item_metadata_log USING (batch_week) GROUP BY ALL
UNION ALL
SELECT batch_week, 'playlists', count(DISTINCT playlist_id) FROM so_far GROUP BY ALL
UNION ALL
SELECT batch_week, 'users', count(DISTINCT channel_id) FROM so_far GROUP BY ALL
UNION ALL
SELECT batch_week, 'media_items', count(DISTINCT video_id) FROM so_far GROUP BY ALL
UNION ALL
SELECT batch_week, 'artists', count(DISTINCT artist_name) FROM so_far GROUP BY ALL
