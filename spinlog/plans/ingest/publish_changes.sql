-- Load a database from a first delivery, publish a second, and count each key's changed and final rows.
WITH so_far AS (
    SELECT * FROM (VALUES (false), (true)) AS moments (is_after)
    JOIN playlist_feed ON is_after OR received_at < TIMESTAMP '2024-03-04 12:00:00'
), entries AS (
    -- Each log's values, in the order that settles ties: its texts, then its number.
    SELECT is_after, timestp, unnest([
        {table_name: 'playlist_metadata_log', natural_key: playlist_id, second_key: '',
            a: playlist_name, b: artwork_url, c: channel_id, d: '', amount: num_videos::BIGINT},
        ('playlist_plays_log', playlist_id, '', '', '', '', '', views),
        ('playlist_positions_log', playlist_id, video_id, '', '', '', '', position),
        ('media_item_metadata_log', video_id, '', title, track_title, artist_name, image_url, 0)
    ], recursive := true)
    FROM so_far
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), days AS (
    SELECT is_after, table_name, natural_key, second_key, timestp, json_array(a, b, c, d, amount)::VARCHAR AS state
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY is_after, table_name, natural_key, second_key, timestp::DATE
        ORDER BY timestp DESC, a DESC, b DESC, c DESC, d DESC, amount DESC
    ) = 1
), held AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY is_after, table_name, natural_key, second_key ORDER BY timestp
    )
    UNION ALL BY NAME
    SELECT is_after,
        unnest(['playlists', 'users', 'media_items', 'artists']) AS table_name,
        unnest([playlist_id, channel_id, video_id, artist_name]) AS natural_key
    FROM so_far
), compared AS (
    SELECT table_name, natural_key, bool_or(NOT is_after) AS held_before, bool_or(is_after) AS held_after
    FROM held
    WHERE natural_key IS NOT NULL
    GROUP BY table_name, natural_key, second_key, timestp, state
)
SELECT table_name, natural_key,
    count(*) FILTER (NOT held_before) AS inserted,
    count(*) FILTER (NOT held_after) AS deleted,
    count(*) FILTER (held_after) AS row_count
FROM compared
GROUP BY ALL
