-- uses: daily_temperatures, located_cities
SELECT floor(lon)::INTEGER AS cell_lon, floor(lat)::INTEGER AS cell_lat, day, count(*) AS cities,
       avg(mean_temperature) AS mean_temperature, max(max_temperature) AS max_temperature
FROM daily_temperatures JOIN located_cities USING (country, city_name)
GROUP BY ALL
