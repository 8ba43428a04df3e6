-- uses: classified_lookups
SELECT request_id, q, body FROM classified_lookups WHERE outcome = 'ok'
