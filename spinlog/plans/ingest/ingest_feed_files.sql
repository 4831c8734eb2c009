-- Run the main job on the crawl files, into scratch CSV and an empty database, and show what was loaded.
WITH documents AS (
    -- DuckDB also takes trailing commas and NaN, which are not JSON.
    SELECT file_name, CASE WHEN json_valid(content) AND NOT regexp_matches(
        regexp_replace(content, '"(\\.|[^"\\])*"', '0', 'g'), ',\s*[\]}]|NaN|Infinity'
    ) THEN content::JSON END AS document
    FROM feed_files
), files AS (
    SELECT file_name, json_extract(document, '$[*]') AS records
    FROM documents
    WHERE json_type(document) = 'ARRAY'
        AND len(list_filter(json_extract(document, '$[*]'), lambda record: json_type(record) <> 'OBJECT')) = 0
), raw AS (
    SELECT file_name, generate_subscripts(records, 1)::INTEGER AS record_no, unnest(records) AS record FROM files
), records AS (
    SELECT file_name, record_no, record,
        record ->> 'playlist_id' AS playlist_id,
        record ->> 'playlist_name' AS playlist_name,
        record ->> 'artwork_url' AS artwork_url,
        record ->> 'channel_id' AS channel_id,
        CASE WHEN (record ->> 'views') SIMILAR TO '-?\d+'
            THEN try_cast(record ->> 'views' AS BIGINT) END AS views,
        CASE WHEN (record ->> 'num_videos') SIMILAR TO '-?\d+'
            THEN try_cast(record ->> 'num_videos' AS INTEGER) END AS num_videos,
        CASE WHEN (record ->> 'timestp') SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            THEN try_cast(record ->> 'timestp' AS TIMESTAMP) END AS timestp,
        record ->> 'video_id' AS video_id,
        record ->> 'title' AS title,
        record ->> 'artist_name' AS artist_name,
        record ->> 'image_url' AS image_url,
        record ->> 'track_title' AS track_title,
        CASE WHEN (record ->> 'position') SIMILAR TO '-?\d+'
            THEN try_cast(record ->> 'position' AS INTEGER) END AS position
    FROM raw
), fit AS (
    SELECT * FROM records
    WHERE NOT (views IS NULL AND (record ->> 'views') IS NOT NULL)
        AND NOT (num_videos IS NULL AND (record ->> 'num_videos') IS NOT NULL)
        AND NOT (timestp IS NULL AND (record ->> 'timestp') IS NOT NULL)
        AND NOT (position IS NULL AND (record ->> 'position') IS NOT NULL)
), used AS (
    SELECT *, timestp::DATE AS day
    FROM fit
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), playlist_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, playlist_name DESC, artwork_url DESC, channel_id DESC, num_videos DESC
    ) = 1
), playlist_metadata_log AS (
    SELECT * FROM playlist_metadata_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR playlist_name IS DISTINCT FROM lag(playlist_name) OVER history
        OR artwork_url IS DISTINCT FROM lag(artwork_url) OVER history
        OR channel_id IS DISTINCT FROM lag(channel_id) OVER history
        OR num_videos IS DISTINCT FROM lag(num_videos) OVER history
), playlist_plays_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, day
        ORDER BY timestp DESC, views DESC
    ) = 1
), playlist_plays_log AS (
    SELECT * FROM playlist_plays_log_periods
    WINDOW history AS (PARTITION BY playlist_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR views IS DISTINCT FROM lag(views) OVER history
), playlist_positions_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id, video_id, day
        ORDER BY timestp DESC, position DESC
    ) = 1
), playlist_positions_log AS (
    SELECT * FROM playlist_positions_log_periods
    WINDOW history AS (PARTITION BY playlist_id, video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR position IS DISTINCT FROM lag(position) OVER history
), media_item_metadata_log_periods AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY video_id, day
        ORDER BY timestp DESC, title DESC, track_title DESC, artist_name DESC, image_url DESC
    ) = 1
), media_item_metadata_log AS (
    SELECT * FROM media_item_metadata_log_periods
    WINDOW history AS (PARTITION BY video_id ORDER BY timestp)
    QUALIFY row_number() OVER history = 1
        OR title IS DISTINCT FROM lag(title) OVER history
        OR track_title IS DISTINCT FROM lag(track_title) OVER history
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER history
        OR image_url IS DISTINCT FROM lag(image_url) OVER history
)
SELECT 'playlist_metadata_log' AS table_name, count(*) AS row_count, max(timestp) AS last_logged
FROM playlist_metadata_log
UNION ALL
SELECT 'playlist_plays_log' AS table_name, count(*) AS row_count, max(timestp) AS last_logged
FROM playlist_plays_log
UNION ALL
SELECT 'playlist_positions_log' AS table_name, count(*) AS row_count, max(timestp) AS last_logged
FROM playlist_positions_log
UNION ALL
SELECT 'media_item_metadata_log' AS table_name, count(*) AS row_count, max(timestp) AS last_logged
FROM media_item_metadata_log
UNION ALL
SELECT 'playlists', count(DISTINCT playlist_id), NULL FROM fit
UNION ALL
SELECT 'users', count(DISTINCT channel_id), NULL FROM fit
UNION ALL
SELECT 'media_items', count(DISTINCT video_id), NULL FROM fit
UNION ALL
SELECT 'artists', count(DISTINCT artist_name), NULL FROM fit
