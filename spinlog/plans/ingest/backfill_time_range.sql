-- Ingest the positions log without one week, backfill that week, and list the log rows that this changes.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), outside AS (
    SELECT * FROM used WHERE day NOT BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
), old_log_periods AS (
    SELECT * FROM outside
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), old_log AS (
    SELECT * FROM old_log_periods
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
), new_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), new_log AS (
    SELECT * FROM new_log_periods
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
)
SELECT playlist_id, video_id, timestp AS ingest_timestamp, position, 'insert' AS action
FROM new_log ANTI JOIN old_log USING (playlist_id, video_id, timestp)
UNION ALL
SELECT playlist_id, video_id, timestp, position, 'delete'
FROM old_log ANTI JOIN new_log USING (playlist_id, video_id, timestp)
