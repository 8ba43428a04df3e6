-- uses: checked_messages
SELECT topic, partition_no, msg_offset, country_code, country FROM checked_messages
