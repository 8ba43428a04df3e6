-- uses: response_filter
SELECT topic, q, body AS document FROM response_filter JOIN country_regions ON country = string_split(q, ',')[-1]
