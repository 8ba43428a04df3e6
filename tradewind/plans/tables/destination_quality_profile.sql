-- uses: stored_rows
SELECT topic, country, time::DATE AS day, count(*) AS row_count, count(DISTINCT city_name) AS cities,
       count(*) - count(DISTINCT (city_name, time)) AS repeated_rows,
       count(*) - count(temperature) AS null_temperature,
       count(*) - count(humidity) AS null_humidity,
       count(*) - count(wind_speed) AS null_wind,
       count(*) FILTER (temperature NOT BETWEEN -90 AND 60) AS bad_temperature,
       count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS bad_humidity,
       count(*) FILTER (wind_speed NOT BETWEEN 0 AND 120) AS bad_wind
FROM stored_rows
GROUP BY ALL
