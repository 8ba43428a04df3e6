-- uses: checked_messages
WITH marked AS (
    SELECT topic, sent_at, reason, value_bytes,
           epoch(sent_at - lag(sent_at) OVER (PARTITION BY topic ORDER BY sent_at)) > 1800 AS starts
    FROM checked_messages
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic ORDER BY sent_at) AS session FROM marked
)
SELECT topic, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages, count(reason) AS rejected,
       coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM numbered
GROUP BY topic, session
