-- uses: conform_types, stored_rows
SELECT c.* EXCLUDE (partition_no, msg_offset)
FROM conform_types c
JOIN topic_messages USING (topic, partition_no, msg_offset)
ANTI JOIN stored_rows USING (topic, country, city_name, time)
QUALIFY row_number() OVER (
    PARTITION BY topic, country, city_name, time ORDER BY sent_at DESC, partition_no DESC, msg_offset DESC) = 1
