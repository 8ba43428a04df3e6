-- uses: plausible_readings
SELECT entry_id, s.temperature AS supplied_temperature, r.time AS stored_time, r.temperature AS stored_temperature,
       trunc(epoch(r.time - s.time))::BIGINT AS seconds_apart
FROM supplied_readings s
LEFT JOIN plausible_readings r ON r.country = s.country AND r.city_name = s.city_name
    AND r.time BETWEEN s.time - INTERVAL 5400 SECONDS AND s.time + INTERVAL 5400 SECONDS
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY abs(epoch(r.time - s.time)), r.time) = 1
