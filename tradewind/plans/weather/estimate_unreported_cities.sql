-- uses: daily_temperatures, city_distances
WITH nearest AS (
    SELECT p.country, p.city_name, d.day, d.mean_temperature, 1 / greatest(km, 1) ** 2 AS weight
    FROM city_distances p
    JOIN daily_temperatures d ON d.country = other_country AND d.city_name = other_name
    ANTI JOIN daily_temperatures own ON own.country = p.country AND own.city_name = p.city_name AND own.day = d.day
    QUALIFY row_number() OVER (PARTITION BY p.country, p.city_name, d.day ORDER BY km, other_country, other_name) <= 4
)
SELECT country, city_name, day, count(*)::INTEGER AS neighbours,
       sum(weight * mean_temperature) / sum(weight) AS estimate
FROM nearest
GROUP BY ALL
