-- uses: observations, stored_rows
WITH records AS (
    SELECT country, city_name, round(max(temperature), 2) AS high, round(min(temperature), 2) AS low
    FROM stored_rows WHERE temperature BETWEEN -90 AND 60
    GROUP BY country, city_name HAVING count(DISTINCT time::DATE) >= 7
)
SELECT topic, partition_no, msg_offset, country, city_name, time, temperature,
       if(temperature > high, 'high', 'low') AS kind, if(temperature > high, high, low) AS record_temperature
FROM observations JOIN records USING (country, city_name)
WHERE temperature BETWEEN -90 AND 60 AND temperature NOT BETWEEN low AND high
