SELECT topic, partition_no, arg_max(next_offset, batch_id) AS next_offset
FROM committed_offsets
WHERE topic IN ('southeast_asia', 'east_asia')
GROUP BY ALL
