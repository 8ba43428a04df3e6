-- uses: plausible_readings
WITH numbered AS (
    SELECT country, city_name, time, round(temperature, 2) AS rounded,
           row_number() OVER (PARTITION BY country, city_name ORDER BY time)
               - row_number() OVER (PARTITION BY country, city_name, round(temperature, 2) ORDER BY time) AS run
    FROM plausible_readings
)
SELECT country, city_name, min(time) AS first_time, max(time) AS last_time, count(*) AS readings, rounded AS temperature
FROM numbered
GROUP BY country, city_name, rounded, run
HAVING readings >= 4 AND epoch(last_time - first_time) >= 43200
