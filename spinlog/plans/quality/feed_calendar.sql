-- Every day that the feed spans with how much was observed, so that empty days show.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), spine AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM used
)
SELECT day, count(timestp) AS observations, count(DISTINCT playlist_id) AS playlists,
    count(DISTINCT video_id) AS videos, min(timestp) AS first_seen, max(timestp) AS last_seen
FROM spine LEFT JOIN used USING (day) GROUP BY day
