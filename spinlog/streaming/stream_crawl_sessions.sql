-- The streamed feed grouped back into crawls, whose rows share neither an id nor a time.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), marked AS (
    SELECT *, timestp > lag(timestp) OVER (PARTITION BY playlist_id ORDER BY timestp) + INTERVAL 60 SECOND AS is_start
    FROM used
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY playlist_id ORDER BY timestp) AS crawl FROM marked
)
SELECT playlist_id, min(timestp) AS started, max(timestp) AS ended, count(*) AS observations,
    max(position) AS last_position
FROM numbered GROUP BY playlist_id, crawl
