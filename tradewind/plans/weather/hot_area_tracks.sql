-- uses: grid_daily_temperature
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY day, cell_lon, cell_lat) AS node
    FROM grid_daily_temperature WHERE max_temperature >= 35
), links AS (
    SELECT a.node AS a, b.node AS b
    FROM hot a JOIN hot b
        ON abs(a.day - b.day) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 AND abs(a.cell_lat - b.cell_lat) <= 1
), reach(start, node) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT start, b FROM reach JOIN links ON a = node WHERE b > start
), tracks AS (
    SELECT node, min(start) AS track FROM reach GROUP BY node
)
SELECT min(day) AS first_day, arg_min(cell_lon, node) AS start_lon, arg_min(cell_lat, node) AS start_lat,
       max(day) AS last_day, count(*) AS cell_days, max(max_temperature) AS peak_temperature
FROM hot JOIN tracks USING (node)
GROUP BY track
