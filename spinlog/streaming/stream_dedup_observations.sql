-- The streamed feed with each observation exactly once.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
)
SELECT DISTINCT * EXCLUDE (received_at, day) FROM used
