-- Each video's run across all playlists: debut, spread, peak and time in a top ten.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
)
SELECT video_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT day) FILTER (position BETWEEN 1 AND 10) AS top_ten_days,
    min(position) FILTER (position > 0) AS peak_position,
    first(timestp ORDER BY position, timestp) FILTER (position > 0) AS peak_time,
    first(playlist_id ORDER BY position, timestp, playlist_id) FILTER (position > 0) AS peak_playlist
FROM used GROUP BY video_id
