-- The days on which a playlist's total fell, or jumped far beyond its usual pace.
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
), paced AS (
    SELECT playlist_id, day, gain, gain // days AS rate,
        CASE WHEN count(*) OVER earlier = 15 THEN quantile_disc(gain // days, 0.5) OVER earlier END AS usual_rate
    FROM steps
    WINDOW earlier AS (PARTITION BY playlist_id ORDER BY day ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
)
SELECT playlist_id, day, CASE WHEN gain < 0 THEN 'fall' ELSE 'spike' END AS kind, gain, rate, usual_rate
FROM paced WHERE gain < 0 OR (usual_rate > 0 AND rate > 10 * usual_rate)
