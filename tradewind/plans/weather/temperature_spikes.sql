-- uses: plausible_readings
WITH rounded AS (SELECT country, city_name, time, round(temperature, 2) AS temperature FROM plausible_readings)
SELECT *, lag(temperature) OVER series AS previous_temperature, lead(temperature) OVER series AS next_temperature
FROM rounded
WINDOW series AS (PARTITION BY country, city_name ORDER BY time)
QUALIFY epoch(time - lag(time) OVER series) <= 28800 AND epoch(lead(time) OVER series - time) <= 28800
    AND (temperature - greatest(previous_temperature, next_temperature) > 10.005
         OR least(previous_temperature, next_temperature) - temperature > 10.005)
