-- uses: conform_types
SELECT topic, partition_no, msg_offset,
       row_number() OVER (PARTITION BY topic ORDER BY sent_at, partition_no, msg_offset) AS id,
       city_name, country, time, temperature, humidity, wind_speed
FROM conform_types JOIN topic_messages USING (topic, partition_no, msg_offset)
