-- Missing and distinct values per feed field and day of arrival.
WITH texts AS (
    SELECT received_at::DATE AS day, COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM playlist_feed
)
SELECT day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value SIMILAR TO ' *') AS blank_count, count(DISTINCT value) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (day))))
GROUP BY day, field
