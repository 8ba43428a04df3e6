-- uses: daily_temperatures
SELECT d.country, d.city_name, d.day, d.mean_temperature, avg(b.mean_temperature) AS baseline,
       count(*)::INTEGER AS baseline_days, if(d.mean_temperature > baseline, 'warm', 'cold') AS direction
FROM daily_temperatures d
JOIN daily_temperatures b ON b.country = d.country AND b.city_name = d.city_name AND d.day - b.day BETWEEN 1 AND 7
GROUP BY d.country, d.city_name, d.day, d.mean_temperature
HAVING baseline_days >= 4 AND abs(d.mean_temperature - baseline) > 3.00001
