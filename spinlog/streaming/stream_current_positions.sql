-- Each video's latest position in each playlist, as kept from the streamed feed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
)
SELECT playlist_id, video_id, first(position ORDER BY timestp DESC, position DESC) AS position,
    min(timestp) AS first_seen, max(timestp) AS last_seen
FROM used GROUP BY playlist_id, video_id
