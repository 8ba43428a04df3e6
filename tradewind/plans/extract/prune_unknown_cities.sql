-- uses: classified_lookups
WITH entries AS (SELECT name || ',' || country AS q, count(*) AS removed_entries FROM city_catalog GROUP BY ALL)
SELECT q, removed_entries, count(*) AS requests, count(DISTINCT sweep_id) FILTER (status = 404) AS not_found_sweeps,
       max(requested_at) AS last_asked_at
FROM classified_lookups JOIN entries USING (q)
GROUP BY q, removed_entries
HAVING not_found_sweeps >= 2 AND NOT bool_or(outcome = 'ok')
