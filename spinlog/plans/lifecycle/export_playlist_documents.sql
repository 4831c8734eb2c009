-- Write a JSON document for each playlist, and show what the documents hold.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), current_rows AS (
    SELECT * FROM used QUALIFY day = max(day) OVER (PARTITION BY playlist_id)
), heads AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY playlist_id
        ORDER BY timestp DESC, playlist_name DESC, views DESC
    ) = 1
), tracks AS (
    SELECT playlist_id, video_id, min(position) FILTER (position > 0) AS place FROM current_rows GROUP BY ALL
)
SELECT playlist_id, timestp AS updated_at, playlist_name, views AS plays, count(*) AS track_count,
    string_agg(t.video_id, ',' ORDER BY place NULLS LAST, t.video_id) AS video_ids
FROM heads JOIN tracks t USING (playlist_id) GROUP BY ALL
