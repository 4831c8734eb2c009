-- Split the crawl files into sound records and dead letters, and list the dead letters.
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
), faults AS (
    SELECT file_name, record_no, CASE
        WHEN views IS NULL AND (record ->> 'views') IS NOT NULL THEN ['bad_type', 'views']
        WHEN num_videos IS NULL AND (record ->> 'num_videos') IS NOT NULL THEN ['bad_type', 'num_videos']
        WHEN timestp IS NULL AND (record ->> 'timestp') IS NOT NULL THEN ['bad_type', 'timestp']
        WHEN position IS NULL AND (record ->> 'position') IS NOT NULL THEN ['bad_type', 'position']
        WHEN playlist_id IS NULL THEN ['missing_required', 'playlist_id']
        WHEN video_id IS NULL THEN ['missing_required', 'video_id']
        WHEN timestp IS NULL THEN ['missing_required', 'timestp']
    END AS fault
    FROM records
)
SELECT file_name, record_no, fault[1] AS reason, fault[2] AS field FROM faults WHERE fault IS NOT NULL
UNION ALL
SELECT file_name, 0, 'malformed', NULL FROM feed_files ANTI JOIN files USING (file_name)
