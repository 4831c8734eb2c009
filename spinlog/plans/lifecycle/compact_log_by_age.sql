-- The stored plays log thinned to weekly rows after 90 days and to monthly rows after 365.
WITH aged AS (
    SELECT *, DATE '2024-02-19' - ingest_timestamp::DATE AS age FROM stored_plays
), tiered AS (
    SELECT *, CASE WHEN age <= 90 THEN 'day' WHEN age <= 365 THEN 'week' ELSE 'month' END AS tier FROM aged
)
SELECT playlist_id, tier, date_trunc(tier, t.ingest_timestamp)::DATE AS period_start,
    max(t.ingest_timestamp) AS ingest_timestamp, first(t.plays ORDER BY t.ingest_timestamp DESC, t.plays DESC) AS plays,
    count(*) AS source_rows
FROM tiered t GROUP BY 1, 2, 3
