SELECT city_id, name, c.country, r.country AS meant_country, if(name IS NULL, 'missing_name', 'misspelt_code') AS reason
FROM city_catalog c JOIN country_regions r ON r.country = upper(trim(c.country, ' '))
WHERE name IS NULL OR c.country <> r.country
