-- The plays log by hour, by week and by month.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), repeated AS (
    SELECT *, unnest(['hour', 'week', 'month']) AS granularity FROM used
), periodic AS (
    SELECT *, date_trunc(granularity, timestp)::TIMESTAMP AS period_start FROM repeated
), log_periods AS (
    SELECT * FROM periodic
    QUALIFY row_number() OVER (
        PARTITION BY granularity, playlist_id, period_start
        ORDER BY timestp DESC, views DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY granularity, playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
)
SELECT granularity, playlist_id, period_start, timestp AS ingest_timestamp, views AS plays FROM log
