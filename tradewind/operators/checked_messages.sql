-- uses: message_fields
WITH converted AS (
    SELECT m.*, coalesce(r.country_name, m.country_code) AS country, round(kelvin - 273.15::DOUBLE, 2) AS temperature
    FROM message_fields m LEFT JOIN country_regions r ON r.country = m.country_code
    WHERE m.topic IN ('southeast_asia', 'east_asia')
)
SELECT *,
       CASE WHEN coalesce(city_name, country) IS NULL AND coalesce(dt, kelvin, humidity, wind_speed) IS NULL
                THEN 'unreadable'
            WHEN city_name IS NULL THEN 'missing_city'
            WHEN country IS NULL THEN 'missing_country'
            WHEN time IS NULL THEN 'missing_time'
            WHEN length(city_name) > 100 THEN 'city_too_long'
            WHEN length(country) > 100 THEN 'country_too_long' END AS reason
FROM converted
