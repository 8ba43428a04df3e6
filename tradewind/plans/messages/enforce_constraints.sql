-- uses: checked_messages
SELECT topic, partition_no, msg_offset, city_name, country, time, reason FROM checked_messages
