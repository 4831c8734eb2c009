-- A weekly top 100 of videos, with climbs, falls and new entries.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), counts AS (
    SELECT date_trunc('week', timestp)::DATE AS week, video_id, count(DISTINCT playlist_id) AS playlists
    FROM used GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week ORDER BY playlists DESC, video_id))::INTEGER AS rank FROM counts
)
SELECT r.week, r.rank, r.video_id, r.playlists, p.rank AS previous_rank, p.rank - r.rank AS movement,
    (count(*) OVER (PARTITION BY r.video_id ORDER BY r.week))::INTEGER AS weeks_on_chart
FROM ranked r LEFT JOIN ranked p ON p.video_id = r.video_id AND p.week = r.week - 7
WHERE r.rank <= 100
