-- uses: daily_temperatures, city_distances
WITH nearest AS (
    SELECT * FROM city_distances WHERE km <= 25
    QUALIFY row_number() OVER (PARTITION BY country, city_name ORDER BY km, other_country, other_name) <= 5
)
SELECT own.country, own.city_name, own.day, own.mean_temperature, count(*)::INTEGER AS neighbours,
       median(other.mean_temperature) AS neighbour_median,
       abs(own.mean_temperature - neighbour_median) > 4.00001 AS suspect
FROM daily_temperatures own
JOIN nearest n ON n.country = own.country AND n.city_name = own.city_name
JOIN daily_temperatures other ON other.country = other_country AND other.city_name = other_name AND other.day = own.day
GROUP BY own.country, own.city_name, own.day, own.mean_temperature
HAVING count(*) >= 2
