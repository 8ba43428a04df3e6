-- uses: highest_temperatures
WITH followed AS (
    SELECT *, min(time) FILTER (temperature < 32) OVER (PARTITION BY country, city_name ORDER BY time DESC) AS closed_at
    FROM highest_temperatures
)
SELECT country, city_name, min(time) AS opened_at, closed_at, max(temperature) AS peak_temperature
FROM followed
WHERE temperature >= 35
GROUP BY country, city_name, closed_at
