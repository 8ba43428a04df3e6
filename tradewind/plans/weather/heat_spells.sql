-- uses: daily_temperatures
WITH hot AS (
    SELECT *, day - (row_number() OVER (PARTITION BY country, city_name ORDER BY day))::INTEGER AS spell
    FROM daily_temperatures WHERE max_temperature >= 35
)
SELECT country, city_name, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS hot_days,
       max(max_temperature) AS peak_temperature
FROM hot
GROUP BY country, city_name, spell
HAVING count(*) >= 3
