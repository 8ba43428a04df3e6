-- uses: region_fanout, stored_rows
WITH cities AS (SELECT country, name, topic, count(*) AS entries FROM region_fanout GROUP BY ALL)
SELECT c.country, c.name, c.topic, c.entries, count(s.id) AS stored_rows, count(DISTINCT s.time::DATE) AS days_covered,
       min(s.time) AS first_time, max(s.time) AS last_time
FROM cities c
JOIN country_regions r ON r.country = c.country
LEFT JOIN stored_rows s ON s.country = r.country_name AND s.city_name = c.name
GROUP BY ALL
