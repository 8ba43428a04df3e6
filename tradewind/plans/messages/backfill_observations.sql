-- uses: observations
SELECT topic, partition_no, msg_offset, sent_at, city_name, country, time, temperature, humidity, wind_speed
FROM observations
