WITH texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY doc_id NULLS LAST) AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
),
words AS (SELECT row_no, len(parts) AS n, unnest(parts) AS word, unnest(range(len(parts))) AS place FROM texts),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
),
judged AS (
    SELECT *, place + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY row_no, place) > 1 AS is_late FROM passages
),
covered AS (
    SELECT *, bool_or(is_late) OVER (PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
