-- uses: daily_temperatures
WITH regional AS (
    SELECT d.*, coalesce(r.topic, 'other') AS region
    FROM daily_temperatures d LEFT JOIN country_regions r ON r.country_name = d.country
)
SELECT CASE grouping(region, country, day) WHEN 0 THEN 'country_day' WHEN 1 THEN 'country' WHEN 3 THEN 'region'
            ELSE 'total' END AS level,
       region, country, day, count(DISTINCT (country, city_name)) AS cities, count(*) AS city_days,
       sum(readings)::BIGINT AS readings, avg(mean_temperature) AS mean_temperature,
       min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature
FROM regional
GROUP BY ROLLUP (region, country, day)
HAVING count(*) > 0
