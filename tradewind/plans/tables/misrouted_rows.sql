-- uses: stored_rows
SELECT s.topic, s.country, city_name, r.topic AS expected_topic, count(*) AS row_count,
       min(time) AS first_time, max(time) AS last_time
FROM stored_rows s LEFT JOIN country_regions r ON r.country_name = s.country
WHERE r.topic IS DISTINCT FROM s.topic
GROUP BY ALL
