-- uses: valid_supplied
SELECT entry_id, topic, city_name, country, time,
       if(topic = 'east_asia', temperature, temperature::FLOAT) AS temperature,
       if(topic = 'east_asia', humidity, humidity::FLOAT) AS humidity,
       if(topic = 'east_asia', wind_speed, wind_speed::FLOAT) AS wind_speed
FROM valid_supplied
