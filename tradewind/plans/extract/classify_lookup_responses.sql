SELECT request_id, sweep_id, q, status,
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
            WHEN status = 429 THEN 'rate_limited'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error'
            -- DuckDB also accepts trailing commas and any spelling of NaN and infinity: look for those outside the strings.
            WHEN json_valid(body)
                 AND NOT regexp_matches(
                     regexp_replace(replace(body, '-NaN', 'nan'), '"([^"\\]|\\.)*"|NaN|Infinity', '0', 'g'),
                     '(?i)nan|inf|,\s*[\]}]')
                THEN 'ok'
            ELSE 'invalid_json' END AS outcome,
       nullif(regexp_extract(error, '^[A-Za-z]+'), '') AS error_class
FROM lookup_responses
