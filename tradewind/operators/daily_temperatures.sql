-- uses: plausible_readings
SELECT country, city_name, time::DATE AS day, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM plausible_readings
GROUP BY ALL
