-- uses: daily_temperatures
SELECT country, day,
       (row_number() OVER (PARTITION BY country, day ORDER BY round(d.max_temperature, 2) DESC, city_name))::INTEGER
           AS rank_no,
       city_name, round(d.max_temperature, 2) AS max_temperature
FROM daily_temperatures d
QUALIFY rank_no <= 10
