-- The codes that reissues gave to one song, grouped.
WITH RECURSIVE entries AS (
    SELECT DISTINCT replace(replace(upper(isrc), '-', ''), ' ', '') AS code,
        nullif(lower(trim(track, ' ')), '') AS song, nullif(lower(trim(artist, ' ')), '') AS credit
    FROM track_catalog WHERE regexp_full_match(code, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
), links AS (
    SELECT DISTINCT a.code AS a, b.code AS b FROM entries a JOIN entries b USING (song, credit)
), reach (code, other) AS (
    SELECT code, code FROM entries
    UNION
    SELECT code, b FROM reach JOIN links ON a = other
)
SELECT code, min(other) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY code
