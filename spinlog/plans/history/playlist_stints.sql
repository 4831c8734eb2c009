-- Each unbroken stay of a video in a playlist, with its length and best position.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), lineups AS (
    SELECT playlist_id, day, video_id, min(position) FILTER (position > 0) AS position FROM used GROUP BY ALL
), runs AS (
    SELECT *, max(day) OVER (PARTITION BY playlist_id) AS final_day,
        dense_rank() OVER (PARTITION BY playlist_id ORDER BY day)
            - row_number() OVER (PARTITION BY playlist_id, video_id ORDER BY day) AS days_missed
    FROM lineups
)
SELECT playlist_id, video_id,
    (row_number() OVER (PARTITION BY playlist_id, video_id ORDER BY days_missed))::INTEGER AS stint_no,
    min(day) AS first_day, max(day) AS last_day, count(*) AS days_seen, min(position) AS best_position,
    max(day) = max(final_day) AS ongoing
FROM runs GROUP BY playlist_id, video_id, days_missed
