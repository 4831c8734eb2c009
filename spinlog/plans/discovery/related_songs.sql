-- For each video, the five others that most often share a current playlist with it.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), current_rows AS (
    SELECT * FROM used QUALIFY day = max(day) OVER (PARTITION BY playlist_id)
), edges AS MATERIALIZED (
    SELECT DISTINCT playlist_id, video_id FROM current_rows
)
SELECT a.video_id, (row_number() OVER (PARTITION BY a.video_id ORDER BY count(*) DESC, b.video_id))::INTEGER AS rank,
    b.video_id AS related_video_id, count(*) AS shared
FROM edges a JOIN edges b ON a.playlist_id = b.playlist_id AND a.video_id <> b.video_id
GROUP BY a.video_id, b.video_id HAVING shared >= 2
QUALIFY rank <= 5
