-- uses: observations
WITH windowed AS (
    SELECT *, make_timestamp((floor(dt / 7200)::BIGINT - unnest([0, 1, 2])) * 7200000000) AS window_start
    FROM observations WHERE wind_speed BETWEEN 0 AND 120
)
SELECT country, city_name, window_start, min(time) FILTER (wind_speed >= 8) AS first_strong_at,
       max(time) FILTER (wind_speed >= 8) AS last_strong_at, count(*) AS observations, max(wind_speed) AS max_wind_speed
FROM windowed
GROUP BY country, city_name, window_start
HAVING count(DISTINCT time) FILTER (wind_speed >= 8) >= 2
