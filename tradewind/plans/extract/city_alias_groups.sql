-- uses: answered_places
WITH RECURSIVE answers AS (
    SELECT q, answered_name || ',' || answered_country AS answered
    FROM answered_places WHERE answered_name <> '' AND answered_country <> ''
), links AS (
    SELECT q AS a, answered AS b FROM answers UNION SELECT answered, q FROM answers
), reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS lookup_key, min(b) AS group_key, count(*) AS group_size FROM reach GROUP BY a
