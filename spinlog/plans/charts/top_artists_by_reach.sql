-- The 100 artists whose current playlists have the most plays in total.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), current_rows AS (
    SELECT * FROM used QUALIFY day = max(day) OVER (PARTITION BY playlist_id)
), played AS (
    SELECT * FROM used
    WHERE views IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id
        ORDER BY timestp DESC, views DESC
    ) = 1
), artists AS (
    SELECT artist_name, count(DISTINCT playlist_id) AS playlists, count(DISTINCT video_id) AS videos
    FROM current_rows GROUP BY ALL
), reaches AS (
    SELECT held.artist_name, coalesce(sum(views), 0)::BIGINT AS reach
    FROM (SELECT DISTINCT artist_name, playlist_id FROM current_rows) held LEFT JOIN played USING (playlist_id)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY reach DESC, artist_name))::INTEGER AS rank, artist_name, playlists, videos, reach
FROM artists JOIN reaches USING (artist_name)
QUALIFY rank <= 100
