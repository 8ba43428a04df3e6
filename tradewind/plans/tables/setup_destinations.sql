SELECT 'southeast_asia' AS topic, 1::BIGINT AS id, 'Hà Nội' AS city_name, 'Vietnam' AS country,
       TIMESTAMP '2025-08-30 10:00:00' AS time, 30.5::DOUBLE AS temperature, 70::DOUBLE AS humidity,
       3.2::FLOAT::DOUBLE AS wind_speed
UNION ALL
SELECT 'east_asia', 1, 'Beijing', 'China', TIMESTAMP '2025-08-30 15:00:00', 32.1, 65, 2.8
