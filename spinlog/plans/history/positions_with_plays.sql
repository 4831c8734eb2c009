-- Each stored position change with the playlist's plays then and a week later, to size the exposure.
WITH moves AS (
    SELECT playlist_id, media_item_id, ingest_timestamp, max(position) AS position FROM stored_positions GROUP BY ALL
), totals AS (
    SELECT playlist_id, ingest_timestamp AS logged, max(plays) AS plays
    FROM stored_plays WHERE plays IS NOT NULL GROUP BY ALL
)
SELECT m.*, a.plays AS plays_then, b.plays AS plays_week_later, b.plays - a.plays AS week_gain
FROM moves m
ASOF LEFT JOIN totals a ON a.playlist_id = m.playlist_id AND ingest_timestamp >= a.logged
ASOF LEFT JOIN totals b ON b.playlist_id = m.playlist_id AND ingest_timestamp + INTERVAL 168 HOUR >= b.logged
