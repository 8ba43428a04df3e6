-- uses: checked_messages
WITH days AS (
    SELECT topic, sent_at::DATE AS day, count(*) AS messages, count(reason) AS invalid_messages
    FROM checked_messages GROUP BY ALL
), judged AS (
    SELECT *, min(day) FILTER (invalid_messages > 0) OVER () AS stop FROM days
)
SELECT * EXCLUDE (stop),
       CASE WHEN day = stop THEN 'failed' WHEN day > stop THEN 'not_reached' ELSE 'loaded' END AS status,
       if(status = 'loaded', messages, 0) AS stored_rows
FROM judged
