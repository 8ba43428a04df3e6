-- uses: stored_rows
SELECT row_number() OVER (ORDER BY time, topic, s.id) AS id, topic, s.id AS source_id,
       city_name, country, time, temperature, humidity, wind_speed
FROM stored_rows s
