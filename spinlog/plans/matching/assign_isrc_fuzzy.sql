-- Each stored video's closest catalog track by the same artist, allowing two misspelled characters.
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
), measured AS (
    -- DuckDB counts edits in bytes, so each pair is first respelled in one-byte characters.
    SELECT media_item_id, isrc, track,
        array_to_string(list_distinct(string_split(title || song, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes,
        levenshtein(translate(title, alphabet, bytes), translate(song, alphabet, bytes))::INTEGER AS distance
    FROM videos JOIN entries USING (credit)
    WHERE abs(length(title) - length(song)) <= 2
)
SELECT media_item_id, isrc, track, distance FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY media_item_id ORDER BY distance, isrc, track) = 1
