-- uses: response_filter
SELECT q, try(body ->> '$.name') AS answered_name, try(body ->> '$.sys.country') AS answered_country
FROM response_filter
WHERE answered_name IS NOT NULL AND answered_country IS NOT NULL
