-- Stored videos that lack an artist or song title, with what their display title gives back.
WITH items AS (
    SELECT * FROM stored_item_metadata
    QUALIFY row_number() OVER (
        PARTITION BY media_item_id
        ORDER BY ingest_timestamp DESC, primary_title DESC, secondary_title DESC, artist_id DESC
    ) = 1
), lacking AS (
    SELECT *, regexp_replace(primary_title, '[(\[][^)\]]*[)\]]', '', 'g') AS bare,
        regexp_extract(bare, '(?s)^(?:(.*?) [-–] )?(.*)$', ['credit', 'song']) AS parts
    FROM items WHERE primary_title IS NOT NULL AND (artist_id IS NULL OR secondary_title IS NULL)
), found AS (
    SELECT *, nullif(trim(parts.song, ' '), '') AS found_title, (
        SELECT min(id) FROM stored_artists WHERE lower(trim(name, ' ')) = nullif(lower(trim(parts.credit, ' ')), '')
    ) AS found_artist
    FROM lacking
)
SELECT media_item_id, coalesce(f.secondary_title, found_title) AS secondary_title,
    coalesce(f.artist_id, found_artist) AS artist_id,
    (f.secondary_title IS NULL AND found_title IS NOT NULL)::INTEGER
        + (f.artist_id IS NULL AND found_artist IS NOT NULL)::INTEGER AS filled
FROM found f
