-- uses: checked_messages
SELECT topic, partition_no, msg_offset, dt, time FROM checked_messages
