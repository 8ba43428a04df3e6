-- uses: checked_messages
SELECT topic, partition_no, msg_offset, kelvin, temperature FROM checked_messages
