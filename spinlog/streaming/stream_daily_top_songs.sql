-- Each day's ten videos that are in the most playlists, as kept from the streamed feed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), standings AS (
    SELECT day, video_id, count(DISTINCT playlist_id) AS playlists, min(position) FILTER (position > 0) AS best_position
    FROM used GROUP BY ALL
)
SELECT day, (row_number() OVER (
    PARTITION BY day ORDER BY playlists DESC, best_position NULLS LAST, video_id
))::INTEGER AS rank, video_id, playlists, best_position
FROM standings
QUALIFY rank <= 10
