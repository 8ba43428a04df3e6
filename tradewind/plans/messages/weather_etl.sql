-- uses: observations
SELECT topic, city_name, country, time, temperature, humidity, wind_speed FROM observations
