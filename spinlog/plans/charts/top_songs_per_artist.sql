-- Each artist's five videos that are in the most playlists right now.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), current_rows AS (
    SELECT * FROM used QUALIFY day = max(day) OVER (PARTITION BY playlist_id)
), standings AS (
    SELECT video_id, count(DISTINCT playlist_id) AS playlists, min(position) FILTER (position > 0) AS best_position
    FROM current_rows GROUP BY ALL
), credits AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY video_id
        ORDER BY timestp DESC, artist_name DESC, title DESC
    ) = 1
)
SELECT artist_name, (row_number() OVER (
    PARTITION BY artist_name ORDER BY playlists DESC, best_position NULLS LAST, video_id
))::INTEGER AS rank, video_id, title, playlists, best_position
FROM standings JOIN credits USING (video_id) WHERE artist_name IS NOT NULL
QUALIFY rank <= 5
