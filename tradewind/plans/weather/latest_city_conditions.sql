-- uses: pooled_readings
SELECT *, floor(epoch(TIMESTAMP '2025-07-29' - time))::BIGINT AS age_seconds
FROM pooled_readings
WHERE time <= TIMESTAMP '2025-07-29'
QUALIFY time = max(time) OVER (PARTITION BY country, city_name)
