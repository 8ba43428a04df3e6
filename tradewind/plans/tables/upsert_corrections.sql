-- uses: narrowed_supplied, stored_rows
WITH latest AS (
    SELECT * FROM narrowed_supplied
    QUALIFY row_number() OVER (PARTITION BY topic, country, city_name, time ORDER BY entry_id DESC) = 1
)
SELECT *, 'kept' AS action FROM stored_rows ANTI JOIN latest USING (topic, country, city_name, time)
UNION ALL
SELECT topic, id, city_name, country, time, l.temperature, l.humidity, l.wind_speed, 'updated'
FROM stored_rows JOIN latest l USING (topic, country, city_name, time)
UNION ALL
SELECT topic,
       (SELECT coalesce(max(id), 0) FROM stored_rows s WHERE s.topic = l.topic)
           + row_number() OVER (PARTITION BY topic ORDER BY entry_id),
       city_name, country, time, temperature, humidity, wind_speed, 'inserted'
FROM latest l ANTI JOIN stored_rows USING (topic, country, city_name, time)
