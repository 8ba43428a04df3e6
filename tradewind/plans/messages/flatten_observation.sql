-- uses: checked_messages
SELECT topic, partition_no, msg_offset, city_name, country_code, dt, kelvin, humidity, wind_speed FROM checked_messages
