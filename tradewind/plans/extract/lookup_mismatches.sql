-- uses: answered_places
SELECT q, answered_name, answered_country,
       if(ends_with(q, ',' || answered_country), 'other_name', 'other_country') AS kind,
       count(*) AS answers, (sum(count(*)) OVER (PARTITION BY q))::BIGINT AS all_answers
FROM answered_places
GROUP BY q, answered_name, answered_country
QUALIFY answered_name || ',' || answered_country <> q
