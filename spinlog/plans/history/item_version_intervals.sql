-- Every version of each stored video's metadata, with the interval in which it was valid.
WITH versions_periods AS (
    SELECT * FROM stored_item_metadata
    QUALIFY row_number() OVER (
        PARTITION BY media_item_id, ingest_timestamp
        ORDER BY ingest_timestamp DESC, primary_title DESC, secondary_title DESC, artist_id DESC, media_cover_url DESC
    ) = 1
), versions AS (
    SELECT * FROM versions_periods
    WINDOW history AS (PARTITION BY media_item_id ORDER BY ingest_timestamp)
    QUALIFY row_number() OVER history = 1
        OR primary_title IS DISTINCT FROM lag(primary_title) OVER history
        OR secondary_title IS DISTINCT FROM lag(secondary_title) OVER history
        OR artist_id IS DISTINCT FROM lag(artist_id) OVER history
        OR media_cover_url IS DISTINCT FROM lag(media_cover_url) OVER history
)
SELECT media_item_id, source_id, (row_number() OVER history)::INTEGER AS version, ingest_timestamp AS valid_from,
    lead(ingest_timestamp) OVER history AS valid_to, primary_title, secondary_title, artist_id, media_cover_url
FROM versions JOIN stored_media_items ON id = media_item_id
WINDOW history AS (PARTITION BY media_item_id ORDER BY ingest_timestamp)
