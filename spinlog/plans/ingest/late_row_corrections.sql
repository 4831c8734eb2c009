-- The plays log entries that rows over a day late insert, update or delete.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), punctual AS (
    SELECT * FROM used WHERE received_at <= timestp + INTERVAL 24 HOUR
), old_log_periods AS (
    SELECT * FROM punctual
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), old_log AS (
    SELECT * FROM old_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
), new_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), new_log AS (
    SELECT * FROM new_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
)
SELECT playlist_id, day,
    CASE WHEN o.timestp IS NULL THEN 'insert' WHEN n.timestp IS NULL THEN 'delete' ELSE 'update' END AS action,
    o.timestp AS old_timestamp, o.views AS old_plays, n.timestp AS new_timestamp, n.views AS new_plays
FROM old_log o FULL JOIN new_log n USING (playlist_id, day)
WHERE o.timestp IS DISTINCT FROM n.timestp OR o.views IS DISTINCT FROM n.views
