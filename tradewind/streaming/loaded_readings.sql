-- uses: conform_types
SELECT * EXCLUDE (partition_no, msg_offset) FROM conform_types
