-- uses: observations
SELECT topic, partition_no, msg_offset, country,
       if(topic = 'east_asia', 'weather_east', 'weather_southeast') AS destination
FROM observations
