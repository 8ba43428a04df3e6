SELECT topic, partition_no, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing_offsets, lag(sent_at) OVER log AS sent_before,
       sent_at AS sent_after
FROM topic_messages
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing_offsets > 0
