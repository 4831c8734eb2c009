-- The stretches in which a playlist went unobserved, which a log cannot tell from days without change.
WITH used AS (
    SELECT *, timestp::DATE AS day
    FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL
), expected AS (
    SELECT playlist_id, unnest(generate_series(min(day), (SELECT max(day) FROM used), INTERVAL 1 DAY))::DATE AS day
    FROM used GROUP BY playlist_id
), missed AS (
    SELECT *, day - (row_number() OVER (PARTITION BY playlist_id ORDER BY day))::INTEGER AS run
    FROM expected ANTI JOIN used USING (playlist_id, day)
)
SELECT playlist_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS days,
    max(day) = (SELECT max(day) FROM used) AS ongoing
FROM missed GROUP BY playlist_id, run
