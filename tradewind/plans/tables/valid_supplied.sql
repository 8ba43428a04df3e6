SELECT *
FROM supplied_readings
WHERE topic IN ('southeast_asia', 'east_asia') AND time IS NOT NULL
  AND length(city_name) <= 100 AND length(country) <= 100
