-- uses: jdbc_append_southeast, jdbc_append_east
SELECT 'southeast_asia' AS topic, * FROM jdbc_append_southeast
UNION ALL
SELECT 'east_asia', * FROM jdbc_append_east
