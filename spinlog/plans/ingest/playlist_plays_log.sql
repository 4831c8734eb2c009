-- The days on which a playlist's running total of plays changed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
)
SELECT playlist_id, timestp AS ingest_timestamp, views AS plays FROM log
