WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeated AS (
    SELECT run, true AS is_repeated FROM windows GROUP BY run HAVING count(run) > 1
),
judged AS (
    SELECT doc_id, place, word, count(is_repeated) OVER behind > 0 AS is_removed
    FROM windows LEFT JOIN repeated USING (run)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
