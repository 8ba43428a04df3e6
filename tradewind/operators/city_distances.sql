-- uses: located_cities
SELECT a.country, a.city_name, b.country AS other_country, b.city_name AS other_name,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
FROM located_cities a JOIN located_cities b ON b.lat BETWEEN a.lat - 0.5 AND a.lat + 0.5
WHERE (a.country, a.city_name) <> (b.country, b.city_name) AND km <= 50
