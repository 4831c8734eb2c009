-- Each genre's 20 videos that are in the most playlists right now.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), current_rows AS (
    SELECT * FROM used QUALIFY day = max(day) OVER (PARTITION BY playlist_id)
), standings AS (
    SELECT video_id, count(DISTINCT playlist_id) AS playlists, min(position) FILTER (position > 0) AS best_position
    FROM current_rows GROUP BY ALL
), genres AS (
    SELECT DISTINCT video_id, lower(genre) AS genre
    FROM used JOIN track_catalog ON lower(track) = lower(track_title) AND lower(artist) = lower(artist_name)
    WHERE genre IS NOT NULL
)
SELECT genre, (row_number() OVER (
    PARTITION BY genre ORDER BY playlists DESC, best_position NULLS LAST, video_id
))::INTEGER AS rank, video_id, playlists, best_position
FROM standings JOIN genres USING (video_id)
QUALIFY rank <= 20
