-- uses: observations
SELECT topic, partition_no, msg_offset, country, city_name, time, delay_seconds,
       if(delay_seconds > 0, 'late', 'ahead') AS kind
FROM observations
WHERE delay_seconds NOT BETWEEN -600 AND 3600
