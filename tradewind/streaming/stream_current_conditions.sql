-- uses: observations
SELECT country, city_name, time, temperature, humidity, wind_speed, sent_at
FROM observations
WHERE time <= sent_at + INTERVAL 600 SECONDS
QUALIFY row_number() OVER (
    PARTITION BY country, city_name ORDER BY time DESC, sent_at DESC, topic DESC, partition_no DESC, msg_offset DESC
) = 1
