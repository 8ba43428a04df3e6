-- uses: checked_messages, recover_mistyped_fields
WITH repaired AS (
    SELECT topic, city_name, country, make_timestamp(r.dt * 1000000) AS time,
           round(r.kelvin - 273.15::DOUBLE, 2) AS temperature,
           try_cast(round(r.humidity) AS INTEGER) AS humidity, r.wind_speed
    FROM checked_messages c JOIN recover_mistyped_fields r USING (topic, partition_no, msg_offset)
    WHERE reason IS NOT NULL AND length(city_name) <= 100 AND length(country) <= 100
      AND try_cast(r.dt AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, city_name, country, r.dt ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1
)
SELECT topic, city_name, country, time,
       if(topic = 'southeast_asia', temperature::FLOAT::DOUBLE, temperature) AS temperature,
       if(topic = 'southeast_asia', humidity::FLOAT::DOUBLE, humidity) AS humidity,
       if(topic = 'southeast_asia', wind_speed::FLOAT::DOUBLE, wind_speed) AS wind_speed
FROM repaired ANTI JOIN (FROM checked_messages WHERE reason IS NULL) USING (topic, city_name, country, time)
