-- How much of each playlist the catalog covers, and how much normalizing the text adds.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), entries AS MATERIALIZED (
    SELECT track, artist,
        nullif(trim(regexp_replace(
            regexp_replace(lower(track), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS song,
        nullif(trim(regexp_replace(
            regexp_replace(lower(artist), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS credit
    FROM track_catalog WHERE isrc IS NOT NULL
), videos AS MATERIALIZED (
    SELECT DISTINCT playlist_id, video_id, track_title, artist_name,
        nullif(trim(regexp_replace(
            regexp_replace(lower(track_title), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS song,
        nullif(trim(regexp_replace(
            regexp_replace(lower(artist_name), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS credit
    FROM used
), judged AS (
    SELECT playlist_id, video_id,
        EXISTS (FROM entries WHERE lower(track) = lower(track_title) AND lower(artist) = lower(artist_name)) AS plain,
        EXISTS (FROM entries e WHERE e.song = v.song AND e.credit = v.credit) AS loose
    FROM videos v
)
SELECT playlist_id, count(DISTINCT video_id) AS videos, count(DISTINCT video_id) FILTER (plain) AS plain_matches,
    count(DISTINCT video_id) FILTER (loose) AS normalized_matches, normalized_matches / videos AS coverage
FROM judged GROUP BY playlist_id
