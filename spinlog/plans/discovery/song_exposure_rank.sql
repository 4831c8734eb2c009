-- How likely a wandering listener is to meet each video.
WITH RECURSIVE used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), edges AS MATERIALIZED (
    SELECT DISTINCT playlist_id, video_id FROM used
), arcs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY origin) AS degree
    FROM (
        SELECT unnest(['p' || playlist_id, 'v' || video_id]) AS origin,
            unnest(['v' || video_id, 'p' || playlist_id]) AS target
        FROM edges
    )
), bases AS MATERIALIZED (
    SELECT 'p' || playlist_id AS node, greatest(max(views), 1) / sum(greatest(max(views), 1)) OVER () AS base
    FROM used GROUP BY playlist_id
    UNION ALL
    SELECT DISTINCT 'v' || video_id, 0 FROM edges
), scores (step, node, score) AS (
    SELECT 0, node, base FROM bases
    UNION ALL
    SELECT step + 1, target, 0.15 * base + 0.85 * sum(score / degree)
    FROM scores JOIN arcs ON origin = scores.node JOIN bases ON bases.node = target
    WHERE step < 20 GROUP BY step, target, base
)
SELECT video_id, count(*) AS playlists, score
FROM edges JOIN scores ON node = 'v' || video_id AND step = 20 GROUP BY video_id, score
