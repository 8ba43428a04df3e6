-- uses: stored_rows
SELECT topic, time::DATE AS day, if(time < TIMESTAMP '2025-07-15', 'archive', 'live') AS store, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, count(DISTINCT (country, city_name)) AS cities
FROM stored_rows
GROUP BY ALL
