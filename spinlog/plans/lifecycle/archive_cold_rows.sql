-- Archive the stored positions log on two dates a month apart, and show what each tier then holds per month.
SELECT CASE WHEN ingest_timestamp < DATE '2023-11-21' THEN 'cold' ELSE 'hot' END AS tier,
    date_trunc('month', ingest_timestamp)::DATE AS month, count(*) AS row_count,
    count(DISTINCT playlist_id) AS playlists,
    min(ingest_timestamp) AS first_logged, max(ingest_timestamp) AS last_logged
FROM stored_positions GROUP BY ALL
