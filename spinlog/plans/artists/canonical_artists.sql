-- One canonical row for stored artists that differ only in case, punctuation, word order or an article.
WITH keyed AS (
    SELECT id, name, nullif(array_to_string(list_sort(
        list_filter(regexp_extract_all(lower(name), '[\p{L}\p{N}]+'), lambda word: word <> 'the')
    ), ' '), '') AS name_key
    FROM stored_artists
)
SELECT id AS artist_id, name_key, min(id) OVER alike AS canonical_id,
    arg_min_null(name, id) OVER alike AS canonical_name, count(*) OVER alike AS variants
FROM keyed
WINDOW alike AS (PARTITION BY name_key, CASE WHEN name_key IS NULL THEN id END)
