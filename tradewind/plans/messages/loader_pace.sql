WITH batches AS (
    SELECT c.topic, date_trunc('hour', max(c.committed_at)) AS hour_start,
           sum(c.next_offset - b.next_offset) AS offsets, epoch(max(c.committed_at) - max(b.committed_at)) AS seconds
    FROM committed_offsets c JOIN committed_offsets b USING (topic, partition_no)
    WHERE b.batch_id = c.batch_id - 1
    GROUP BY c.topic, c.batch_id
)
SELECT topic, hour_start, count(*) AS batches, sum(offsets)::BIGINT AS offsets_read,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       count(*) FILTER (seconds > CASE topic WHEN 'southeast_asia' THEN 20 WHEN 'east_asia' THEN 60 END) AS slow_batches
FROM batches
GROUP BY ALL
