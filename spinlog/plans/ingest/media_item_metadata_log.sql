-- The days on which a video's titles, artist or cover changed, in whichever playlist it was seen.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY video_id, day
        ORDER BY timestp DESC, title DESC, track_title DESC, artist_name DESC, image_url DESC
    ) = 1
), log AS (
    SELECT * FROM log_periods
    WINDOW history AS (PARTITION BY video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR title IS DISTINCT FROM lag(title) OVER history
        OR track_title IS DISTINCT FROM lag(track_title) OVER history
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER history
        OR image_url IS DISTINCT FROM lag(image_url) OVER history
)
SELECT video_id, timestp AS ingest_timestamp, title AS primary_title, track_title AS secondary_title, artist_name,
    image_url AS media_cover_url
FROM log
