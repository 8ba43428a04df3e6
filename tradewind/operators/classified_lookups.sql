-- uses: classify_lookup_responses
SELECT l.*, c.outcome FROM lookup_responses l JOIN classify_lookup_responses c USING (request_id)
