SELECT topic, partition_no, count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_factor
FROM topic_messages
GROUP BY topic, partition_no
