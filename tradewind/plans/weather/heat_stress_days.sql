-- uses: plausible_readings
WITH felt AS (
    SELECT *, temperature + 0.33 * (humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature)))
              - 0.7 * wind_speed - 4 AS apparent
    FROM plausible_readings WHERE humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 120
)
SELECT country, time::DATE AS day, count(DISTINCT city_name) AS cities,
       count(DISTINCT city_name) FILTER (apparent >= 40) AS stressed_cities, max(apparent) AS max_apparent
FROM felt
GROUP BY ALL
