-- The stored metadata and plays logs merged into one history of each playlist's whole state.
WITH described AS (
    SELECT * FROM stored_playlist_metadata
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, playlist_name DESC, cover_url DESC, user_id DESC, num_media_items DESC
    ) = 1
), played AS (
    SELECT * FROM stored_plays
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, ingest_timestamp::DATE
        ORDER BY ingest_timestamp DESC, plays DESC
    ) = 1
), days AS (
    SELECT playlist_id, ingest_timestamp::DATE AS day FROM described
    UNION
    SELECT playlist_id, ingest_timestamp::DATE FROM played
)
SELECT d.playlist_id, day, playlist_name, cover_url, user_id, num_media_items, plays, CASE
    WHEN m.ingest_timestamp::DATE = day AND p.ingest_timestamp::DATE = day THEN 'both'
    WHEN m.ingest_timestamp::DATE = day THEN 'metadata'
    ELSE 'plays'
END AS logged_in
FROM days d
ASOF LEFT JOIN described m ON m.playlist_id = d.playlist_id AND day >= m.ingest_timestamp::DATE
ASOF LEFT JOIN played p ON p.playlist_id = d.playlist_id AND day >= p.ingest_timestamp::DATE
