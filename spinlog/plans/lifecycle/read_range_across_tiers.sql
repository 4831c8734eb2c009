-- Tier the stored plays log and read a range that spans both tiers, with the values in force as it opens.
WITH entries AS (
    SELECT playlist_id, ingest_timestamp, max(plays) AS plays, ingest_timestamp < DATE '2023-11-01' AS is_opening
    FROM stored_plays WHERE ingest_timestamp < DATE '2023-12-15' GROUP BY ALL
)
SELECT *, CASE WHEN ingest_timestamp < DATE '2023-11-21' THEN 'cold' ELSE 'hot' END AS tier
FROM entries
QUALIFY NOT is_opening OR ingest_timestamp = max(ingest_timestamp) OVER (PARTITION BY playlist_id, is_opening)
