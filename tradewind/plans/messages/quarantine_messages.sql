-- uses: checked_messages
SELECT topic, partition_no, msg_offset, sent_at, reason, value_bytes FROM checked_messages WHERE reason IS NOT NULL
