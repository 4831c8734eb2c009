-- Pairs of playlists that hold nearly the same videos, and so inflate playlist counts.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), edges AS MATERIALIZED (
    SELECT DISTINCT playlist_id, video_id FROM used
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS videos FROM edges
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, a.videos AS videos_a, b.videos AS videos_b,
    count(*) AS shared, shared / (videos_a + videos_b - shared) AS similarity
FROM sized a JOIN sized b ON a.video_id = b.video_id AND a.playlist_id < b.playlist_id
GROUP BY 1, 2, 3, 4 HAVING similarity >= 0.5
