-- uses: observations
SELECT topic, partition_no, msg_offset, city_name, country, time,
       if(topic = 'east_asia', temperature, temperature::FLOAT) AS temperature,
       if(topic = 'east_asia', humidity::DOUBLE, humidity::FLOAT) AS humidity,
       if(topic = 'east_asia', wind_speed, wind_speed::FLOAT) AS wind_speed
FROM observations
