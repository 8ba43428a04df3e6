-- uses: stored_rows, setup_destinations
SELECT * FROM stored_rows
UNION ALL
SELECT * REPLACE ((SELECT coalesce(max(id), 0) + 1 FROM stored_rows s WHERE s.topic = seed.topic) AS id)
FROM setup_destinations seed
