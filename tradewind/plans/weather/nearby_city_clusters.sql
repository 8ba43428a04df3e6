-- uses: located_cities, city_distances
WITH RECURSIVE reach(key, country, city_name) AS (
    SELECT city_name || ',' || country_code, country, city_name FROM located_cities
    UNION
    SELECT key, other_country, other_name FROM reach JOIN city_distances USING (country, city_name) WHERE km <= 10
)
SELECT country_code AS country, city_name AS name, min(key) AS cluster_key, count(*) AS cluster_size
FROM reach JOIN located_cities USING (country, city_name)
GROUP BY country_code, city_name
