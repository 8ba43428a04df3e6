-- uses: stored_rows
SELECT country, city_name, lag(time) OVER (PARTITION BY country, city_name ORDER BY time) AS gap_start,
       time AS gap_end, floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds
FROM stored_rows
QUALIFY epoch(gap_end - gap_start) > 43200
