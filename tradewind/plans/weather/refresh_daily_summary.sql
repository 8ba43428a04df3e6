-- uses: pooled_readings, valid_supplied
WITH winners AS (
    SELECT * FROM (SELECT * FROM pooled_readings UNION ALL BY NAME SELECT * FROM valid_supplied)
    QUALIFY row_number() OVER (PARTITION BY country, city_name, time ORDER BY entry_id DESC NULLS LAST) = 1
)
SELECT country, city_name, time::DATE AS day, count(*) AS readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM winners
WHERE temperature BETWEEN -90 AND 60
GROUP BY ALL
