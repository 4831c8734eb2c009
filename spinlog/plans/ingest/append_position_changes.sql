-- Continue a copy of the stored positions log with the feed, and show what was appended.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), translated AS (
    SELECT p.source_id AS playlist_id, m.source_id AS video_id, ingest_timestamp, position
    FROM stored_positions s
    JOIN stored_playlists p ON p.id = s.playlist_id AND p.source = 'YOUTUBE'
    JOIN stored_media_items m ON m.id = s.media_item_id AND m.source = 'YOUTUBE'
), state AS (
    SELECT * FROM translated
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id
        ORDER BY ingest_timestamp DESC, position DESC
    ) = 1
), daily AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), compared AS (
    SELECT playlist_id, video_id, d.timestp, d.position,
        row_number() OVER history = 1 AND s.ingest_timestamp IS NULL AS is_new,
        CASE WHEN row_number() OVER history = 1 THEN s.position ELSE lag(d.position) OVER history END AS previous
    FROM daily d LEFT JOIN state s USING (playlist_id, video_id)
    WHERE s.ingest_timestamp IS NULL OR d.day > s.ingest_timestamp::DATE
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY d.timestp)
)
SELECT playlist_id, video_id, timestp AS ingest_timestamp, position, previous AS previous_position
FROM compared WHERE is_new OR position IS DISTINCT FROM previous
