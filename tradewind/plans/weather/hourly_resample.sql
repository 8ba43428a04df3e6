-- uses: plausible_readings
WITH spans AS (
    SELECT *, lead(time) OVER series AS next_time, lead(temperature) OVER series AS next_temperature
    FROM plausible_readings
    WINDOW series AS (PARTITION BY country, city_name ORDER BY time)
    QUALIFY epoch(next_time - time) <= 21600
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', time) + INTERVAL 1 HOUR, next_time, INTERVAL 1 HOUR)) AS hour_start
    FROM spans
)
SELECT country, city_name, hour_start,
       temperature + (next_temperature - temperature) * epoch(hour_start - time) / epoch(next_time - time)
           AS temperature,
       floor(epoch(next_time - time))::BIGINT AS gap_seconds
FROM hours
UNION ALL
SELECT country, city_name, time, temperature, 0 FROM plausible_readings WHERE time = date_trunc('hour', time)
