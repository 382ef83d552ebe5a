-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
), judged AS (
    SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM runs
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
