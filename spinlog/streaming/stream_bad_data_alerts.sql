-- The two-hour windows in which over 2% of the streamed rows lacked a required field.
WITH windowed AS (
    SELECT *, date_trunc('hour', received_at) - unnest([INTERVAL 0 HOUR, INTERVAL 1 HOUR]) AS window_start
    FROM playlist_feed
)
SELECT window_start, count(*) AS row_count,
    count(*) FILTER (playlist_id IS NULL OR video_id IS NULL OR timestp IS NULL) AS bad_rows,
    count(*) - count(playlist_id) AS no_playlist, count(*) - count(video_id) AS no_video,
    count(*) - count(timestp) AS no_time
FROM windowed GROUP BY window_start HAVING bad_rows * 50 > row_count
