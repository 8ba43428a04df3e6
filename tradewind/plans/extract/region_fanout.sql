SELECT city_id, name, country, topic FROM city_catalog JOIN country_regions USING (country) WHERE name IS NOT NULL
