SELECT r.country AS country_code, r.country_name AS country, c.name AS city_name,
       min(c.coord.lon) AS lon, min(c.coord.lat) AS lat
FROM city_catalog c JOIN country_regions r ON r.country = c.country
WHERE c.name IS NOT NULL AND c.coord.lon BETWEEN -180 AND 180 AND c.coord.lat BETWEEN -90 AND 90
GROUP BY r.country, r.country_name, c.name
HAVING count(DISTINCT c.coord) = 1
