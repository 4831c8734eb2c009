-- When each catalog recording first showed up in each playlist of the streamed feed.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), entries AS (
    SELECT DISTINCT lower(track) AS song, lower(artist) AS credit,
        replace(replace(upper(isrc), '-', ''), ' ', '') AS code
    FROM track_catalog WHERE regexp_full_match(code, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
)
SELECT playlist_id, code AS isrc, min(timestp) AS first_seen, first(video_id ORDER BY timestp, video_id) AS video_id
FROM used JOIN entries ON song = lower(track_title) AND credit = lower(artist_name)
GROUP BY playlist_id, code
