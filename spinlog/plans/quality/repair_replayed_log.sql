-- The stored positions log without the copies, conflicts and idle rows that reruns left in it.
WITH log_periods AS (
    SELECT * FROM stored_positions
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, media_item_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, position DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY playlist_id, media_item_id ORDER BY ingest_timestamp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
)
SELECT * FROM log
