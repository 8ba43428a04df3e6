SELECT topic, partition_no, msg_offset, sent_at, octet_length(value) AS value_bytes
FROM topic_messages
WHERE topic IN ('southeast_asia', 'east_asia')
