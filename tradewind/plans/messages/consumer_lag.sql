-- uses: committed_positions
WITH marked AS (
    SELECT *, msg_offset >= coalesce(next_offset, msg_offset) AS pending
    FROM topic_messages FULL JOIN committed_positions USING (topic, partition_no)
)
SELECT topic, partition_no, next_offset AS committed_offset, min(msg_offset) AS first_offset,
       max(msg_offset) + 1 AS end_offset, count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(sent_at) FILTER (pending) AS oldest_pending_at, greatest(min(msg_offset) - next_offset, 0) AS expired_offsets
FROM marked
WHERE topic IN ('southeast_asia', 'east_asia')
GROUP BY topic, partition_no, next_offset
