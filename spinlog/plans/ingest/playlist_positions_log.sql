-- The days on which a video's position in a playlist changed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
)
SELECT playlist_id, video_id, timestp AS ingest_timestamp, position FROM log
