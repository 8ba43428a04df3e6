-- uses: conform_types, committed_positions
SELECT * EXCLUDE (partition_no, msg_offset, next_offset)
FROM conform_types LEFT JOIN committed_positions USING (topic, partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
