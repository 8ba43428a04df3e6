-- uses: stored_rows
SELECT country, city_name, time, temperature, humidity, wind_speed
FROM stored_rows
QUALIFY row_number() OVER (PARTITION BY country, city_name, time ORDER BY topic = 'east_asia' DESC, id DESC) = 1
