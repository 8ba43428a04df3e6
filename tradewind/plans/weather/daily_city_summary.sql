-- uses: pooled_readings
WITH cleaned AS (
    SELECT country, city_name, time, if(temperature BETWEEN -90 AND 60, temperature, NULL) AS temperature,
           if(humidity BETWEEN 0 AND 100, humidity, NULL) AS humidity,
           if(wind_speed BETWEEN 0 AND 120, wind_speed, NULL) AS wind_speed
    FROM pooled_readings
)
SELECT country, city_name, time::DATE AS day, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity,
       max(wind_speed) AS max_wind_speed,
       first(time ORDER BY temperature DESC, time) FILTER (temperature IS NOT NULL) AS hottest_at
FROM cleaned
GROUP BY ALL
