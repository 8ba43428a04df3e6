-- uses: observations
SELECT country, city_name, time, max(temperature) AS temperature
FROM observations
WHERE temperature BETWEEN -90 AND 60
GROUP BY ALL
