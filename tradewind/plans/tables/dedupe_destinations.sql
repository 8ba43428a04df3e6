-- uses: stored_rows
SELECT *, count(*) OVER reading AS copies,
       count(DISTINCT (temperature, humidity, wind_speed)) OVER reading > 1 AS conflicting
FROM stored_rows
WINDOW reading AS (PARTITION BY topic, country, city_name, time)
QUALIFY id = max(id) OVER reading
