-- Each genre's share of all playlist placements, week by week.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), genres AS (
    SELECT DISTINCT video_id, lower(genre) AS genre
    FROM used JOIN track_catalog ON lower(track) = lower(track_title) AND lower(artist) = lower(artist_name)
    WHERE genre IS NOT NULL
), placements AS (
    SELECT DISTINCT date_trunc('week', timestp)::DATE AS week, playlist_id, video_id,
        coalesce((SELECT min(genre) FROM genres g WHERE g.video_id = u.video_id), 'unknown') AS genre
    FROM used u
)
SELECT week, genre, count(*) AS placements, count(DISTINCT video_id) AS videos,
    count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM placements GROUP BY week, genre
