WITH limited AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY sweep_id ORDER BY requested_at)
                             + INTERVAL 120 SECONDS AS starts
    FROM lookup_responses WHERE status = 429
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sweep_id ORDER BY requested_at) AS burst FROM limited
), bursts AS (
    SELECT sweep_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS limited_requests,
           count(DISTINCT q) AS limited_cities
    FROM numbered GROUP BY sweep_id, burst
)
SELECT b.*, count(*) AS all_requests
FROM bursts b JOIN lookup_responses l ON l.sweep_id = b.sweep_id AND l.requested_at BETWEEN started_at AND ended_at
GROUP BY ALL
