-- The playlists and days to crawl again, because positions are missing.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), crawls AS (
    SELECT playlist_id, day, first(num_videos ORDER BY timestp DESC, num_videos DESC) AS declared,
        coalesce(list(DISTINCT position) FILTER (position > 0), []) AS seen
    FROM used GROUP BY ALL
)
SELECT playlist_id, day, declared, len(list_filter(seen, lambda place: place <= declared)) AS observed,
    list_filter(generate_series(1, len(seen) + 1), lambda place: place NOT IN seen)[1]::INTEGER AS first_missing
FROM crawls WHERE declared > observed
