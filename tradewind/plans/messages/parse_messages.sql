-- uses: message_fields
SELECT topic, partition_no, msg_offset, city_name, country_code, time, kelvin, humidity, wind_speed FROM message_fields
