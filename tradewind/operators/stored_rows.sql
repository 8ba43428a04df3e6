SELECT 'southeast_asia' AS topic, id, city_name, country, time,
       temperature::DOUBLE AS temperature, humidity::DOUBLE AS humidity, wind_speed::DOUBLE AS wind_speed
FROM weather_southeast
UNION ALL
SELECT 'east_asia', id, city_name, country, time, temperature, humidity, wind_speed
FROM weather_east
