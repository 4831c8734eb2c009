-- An ISRC for each stored video by its title and artist, ignoring case, punctuation and bracketed tags.
WITH items AS (
    SELECT * FROM stored_item_metadata
    QUALIFY row_number() OVER (
        PARTITION BY media_item_id
        ORDER BY ingest_timestamp DESC, primary_title DESC, secondary_title DESC, artist_id DESC
    ) = 1
), videos AS MATERIALIZED (
    SELECT media_item_id,
        nullif(trim(regexp_replace(
            regexp_replace(lower(name), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS credit,
        nullif(trim(regexp_replace(
            regexp_replace(lower(primary_title), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS display,
        nullif(trim(regexp_replace(
            regexp_replace(lower(secondary_title), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS title
    FROM items JOIN stored_artists ON id = artist_id
), entries AS MATERIALIZED (
    SELECT isrc, track, replace(replace(upper(isrc), '-', ''), ' ', '') AS code,
        nullif(trim(regexp_replace(
            regexp_replace(lower(artist), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS credit,
        nullif(trim(regexp_replace(
            regexp_replace(lower(track), '[(\[][^)\]]*[)\]]', '', 'g'), '[^\p{L}\p{N}]+', ' ', 'g'
        )), '') AS song
    FROM track_catalog WHERE isrc IS NOT NULL
)
SELECT media_item_id, min(code) AS isrc, count(DISTINCT code) AS candidates
FROM videos JOIN entries USING (credit)
WHERE (song = title OR song = display OR credit || ' ' || song = display)
    AND regexp_full_match(code, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
GROUP BY media_item_id
