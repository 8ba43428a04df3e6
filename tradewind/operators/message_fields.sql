WITH documents AS (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS doc FROM topic_messages
)
SELECT topic, partition_no, msg_offset, sent_at, octet_length(value) AS value_bytes,
       doc ->> '$.name' AS city_name,
       doc ->> '$.sys.country' AS country_code,
       CASE WHEN json_type(doc, '$.dt') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> '$.dt' AS INTEGER) END AS dt,
       CASE WHEN json_type(doc, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (doc ->> '$.main.temp') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(doc ->> '$.main.temp' AS DOUBLE) END AS kelvin,
       CASE WHEN json_type(doc, '$.main.humidity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.main.humidity' AS INTEGER) END AS humidity,
       CASE WHEN json_type(doc, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR (doc ->> '$.wind.speed') IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(doc ->> '$.wind.speed' AS DOUBLE) END AS wind_speed,
       make_timestamp(dt::BIGINT * 1000000) AS time,
       doc
FROM documents
