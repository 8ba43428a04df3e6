-- uses: observations, committed_positions, stored_rows
WITH sent AS (
    SELECT topic, country, city_name, time, count(*) AS messages
    FROM observations JOIN committed_positions USING (topic, partition_no)
    WHERE msg_offset < next_offset GROUP BY ALL
)
SELECT topic, country, city_name, time, messages, count(id) AS stored_rows,
       CASE WHEN count(id) = 0 THEN 'missing' WHEN count(id) < messages THEN 'short'
            WHEN count(id) = messages THEN 'matched' ELSE 'surplus' END AS status
FROM sent LEFT JOIN stored_rows USING (topic, country, city_name, time)
GROUP BY topic, country, city_name, time, messages
