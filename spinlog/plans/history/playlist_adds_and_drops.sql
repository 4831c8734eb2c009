-- The videos that entered or left each playlist from one crawled day to the next.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), lineups AS (
    SELECT playlist_id, day, video_id, min(position) FILTER (position > 0) AS position FROM used GROUP BY ALL
), days AS (
    SELECT playlist_id, day, lag(day) OVER (PARTITION BY playlist_id ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT playlist_id, day FROM used)
    QUALIFY previous_day IS NOT NULL
), later AS (
    SELECT * FROM days JOIN lineups USING (playlist_id, day)
), earlier AS (
    SELECT d.*, video_id, position FROM days d JOIN lineups l ON l.playlist_id = d.playlist_id AND l.day = previous_day
)
SELECT playlist_id, day, video_id, 'add' AS change, previous_day, position
FROM later ANTI JOIN earlier USING (playlist_id, day, video_id)
UNION ALL
SELECT playlist_id, day, video_id, 'drop', previous_day, position
FROM earlier ANTI JOIN later USING (playlist_id, day, video_id)
