-- uses: plausible_readings
SELECT country, city_name, time, temperature,
       count(*) OVER past AS readings_24h, avg(temperature) OVER past AS mean_24h,
       min(temperature) OVER past AS min_24h, max(temperature) OVER past AS max_24h
FROM plausible_readings
WINDOW past AS (PARTITION BY country, city_name ORDER BY epoch_us(time) RANGE 86399999999 PRECEDING)
