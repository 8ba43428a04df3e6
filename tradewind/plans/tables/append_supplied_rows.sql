-- uses: narrowed_supplied, stored_rows
SELECT topic,
       (SELECT coalesce(max(id), 0) FROM stored_rows s WHERE s.topic = n.topic)
           + row_number() OVER (PARTITION BY topic ORDER BY entry_id) AS id,
       city_name, country, time, temperature, humidity, wind_speed
FROM narrowed_supplied n
