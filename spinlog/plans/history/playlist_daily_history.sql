-- The stored plays log as one row per playlist and day, with the daily gain.
WITH daily AS (
    SELECT * FROM stored_plays
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, plays DESC
    ) = 1
), days AS (
    SELECT playlist_id, unnest(generate_series(
        greatest(min(ingest_timestamp)::DATE, DATE '2022-09-01'), DATE '2024-02-18', INTERVAL 1 DAY
    ))::DATE AS day
    FROM stored_plays GROUP BY playlist_id
)
SELECT d.playlist_id, day, today.plays, today.plays - eve.plays AS gain, today.ingest_timestamp::DATE = day AS logged
FROM days d
ASOF JOIN daily today ON today.playlist_id = d.playlist_id AND day >= today.ingest_timestamp::DATE
ASOF LEFT JOIN daily eve ON eve.playlist_id = d.playlist_id AND day > eve.ingest_timestamp::DATE
