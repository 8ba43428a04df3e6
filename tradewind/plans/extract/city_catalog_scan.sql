SELECT city_id, name, country, coord.lon AS lon, coord.lat AS lat FROM city_catalog
