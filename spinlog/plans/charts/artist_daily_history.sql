-- Each artist's playlist presence day by day, with a rolling week.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), credited AS (
    SELECT *, min(day) OVER (PARTITION BY artist_name, playlist_id) AS debut FROM used WHERE artist_name IS NOT NULL
)
SELECT artist_name, day, count(DISTINCT playlist_id) AS playlists, count(DISTINCT video_id) AS videos,
    min(position) FILTER (position > 0) AS best_position, (
        SELECT count(DISTINCT w.playlist_id) FROM credited w
        WHERE w.artist_name = c.artist_name AND w.day BETWEEN c.day - 6 AND c.day
    ) AS playlists_7d, count(DISTINCT playlist_id) FILTER (day = debut) AS new_playlists
FROM credited c GROUP BY artist_name, day
