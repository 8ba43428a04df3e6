-- uses: plan_lookup_requests
SELECT q, lang, count(*) AS requests FROM plan_lookup_requests GROUP BY ALL
