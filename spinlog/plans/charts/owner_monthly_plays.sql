-- Gains in plays credited to whoever owned each playlist at the time, by month and with totals.
WITH daily AS (
    SELECT * FROM stored_plays
    WHERE plays IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, plays DESC
    ) = 1
), steps AS (
    SELECT playlist_id, ingest_timestamp::DATE AS day, plays - lag(plays) OVER history AS gain,
        ingest_timestamp::DATE - lag(ingest_timestamp::DATE) OVER history AS days
    FROM daily
    WINDOW history AS (PARTITION BY playlist_id ORDER BY ingest_timestamp)
    QUALIFY gain IS NOT NULL
), owners AS (
    SELECT * FROM stored_playlist_metadata
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, user_id DESC
    ) = 1
), owned AS (
    SELECT s.playlist_id, user_id, date_trunc('month', day)::DATE AS month, gain
    FROM steps s ASOF LEFT JOIN owners o ON o.playlist_id = s.playlist_id AND day >= o.ingest_timestamp::DATE
)
SELECT 'owner_month' AS level, user_id, month, sum(gain)::BIGINT AS plays_gained,
    count(DISTINCT playlist_id) AS playlists
FROM owned GROUP BY user_id, month
UNION ALL
SELECT 'owner', user_id, NULL, sum(gain)::BIGINT, count(DISTINCT playlist_id) FROM owned GROUP BY user_id
UNION ALL
SELECT 'total', NULL, NULL, sum(gain)::BIGINT, count(DISTINCT playlist_id) FROM owned HAVING count(*) > 0
