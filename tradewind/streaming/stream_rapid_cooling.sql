-- uses: highest_temperatures
SELECT *, max(temperature) OVER (
    PARTITION BY country, city_name ORDER BY time
    RANGE BETWEEN INTERVAL 4 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
) AS earlier_high
FROM highest_temperatures
QUALIFY earlier_high - temperature > 7.995
