SELECT 'southeast_asia' AS topic, count(*) AS rows_before, 0::BIGINT AS rows_after FROM weather_southeast
UNION ALL
SELECT 'east_asia', count(*), 0 FROM weather_east
