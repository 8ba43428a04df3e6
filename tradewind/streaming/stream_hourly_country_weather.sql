-- uses: observations
SELECT country, date_trunc('hour', time) AS hour_start, count(*) AS observations, avg(temperature) AS mean_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM observations
WHERE temperature BETWEEN -90 AND 60
GROUP BY ALL
