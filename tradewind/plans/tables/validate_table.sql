SELECT 'southeast_asia' AS destination, if(bool_or(id = 1), 'ok', 'row_missing') AS status, count(*) AS row_count
FROM weather_southeast
UNION ALL
SELECT 'east_asia', if(bool_or(id = 1), 'ok', 'row_missing'), count(*) FROM weather_east
