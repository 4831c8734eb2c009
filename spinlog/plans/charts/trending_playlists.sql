-- The 100 playlists whose plays grew fastest in the last stored week, compared with the week before.
WITH totals AS (
    SELECT playlist_id,
        last(plays ORDER BY ingest_timestamp, plays) FILTER (ingest_timestamp::DATE <= DATE '2024-02-18') AS newest,
        last(plays ORDER BY ingest_timestamp, plays) FILTER (ingest_timestamp::DATE <= DATE '2024-02-11') AS middle,
        last(plays ORDER BY ingest_timestamp, plays) FILTER (ingest_timestamp::DATE <= DATE '2024-02-04') AS oldest
    FROM stored_plays WHERE plays IS NOT NULL GROUP BY playlist_id
), gains AS (
    SELECT playlist_id, newest - middle AS gain, middle - oldest AS previous_gain, gain / previous_gain AS growth
    FROM totals WHERE middle - oldest >= 100
)
SELECT (row_number() OVER (ORDER BY growth DESC, playlist_id))::INTEGER AS rank, * FROM gains
QUALIFY rank <= 100
