WITH waits AS (
    SELECT m.topic, date_trunc('hour', m.sent_at)::TIMESTAMP AS hour_start,
           (epoch_us(arg_min(c.committed_at, c.batch_id)) - epoch_us(m.sent_at)) / 1e6 AS wait
    FROM topic_messages m
    LEFT JOIN committed_offsets c ON c.topic = m.topic AND c.partition_no = m.partition_no AND c.next_offset > m.msg_offset
    WHERE m.topic IN ('southeast_asia', 'east_asia')
    GROUP BY m.topic, m.partition_no, m.msg_offset, m.sent_at
)
SELECT topic, hour_start, count(wait) AS committed_messages, count(*) - count(wait) AS pending_messages,
       avg(wait) AS mean_wait_seconds, list(wait ORDER BY wait)[(95 * count(wait) + 99) // 100] AS p95_wait_seconds,
       max(wait) AS max_wait_seconds
FROM waits GROUP BY topic, hour_start
