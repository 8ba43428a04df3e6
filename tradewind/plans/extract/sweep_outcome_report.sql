-- uses: classified_lookups
SELECT sweep_id, string_split(q, ',')[-1] AS country, count(*) AS requests,
       count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'transport_error') AS transport_errors,
       count(*) FILTER (outcome = 'invalid_json') AS invalid_json,
       count(DISTINCT q) - count(DISTINCT q) FILTER (outcome = 'ok') AS lost_cities,
       min(requested_at) AS started_at, max(requested_at) AS ended_at, avg(elapsed_ms) AS mean_elapsed_ms
FROM classified_lookups
GROUP BY ALL
