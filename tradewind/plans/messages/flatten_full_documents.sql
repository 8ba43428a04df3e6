-- uses: observations
WITH read AS (
    SELECT *,
           [try_cast(x::VARCHAR AS DOUBLE)
            FOR x IN json_extract(doc, ['$.coord.lon', '$.coord.lat', '$.wind.gust', '$.rain.1h'])] AS numbers,
           [try_cast(regexp_extract(x::VARCHAR, '^-?[0-9]+$') AS INTEGER)
            FOR x IN json_extract(doc, ['$.main.pressure', '$.wind.deg', '$.clouds.all', '$.timezone'])] AS integers
    FROM observations
)
SELECT topic, partition_no, msg_offset, city_name, country, time, time + to_seconds(integers[4]) AS local_time,
       numbers[1] AS lon, numbers[2] AS lat, integers[1] AS pressure, integers[2] AS wind_deg, numbers[3] AS wind_gust,
       integers[3] AS cloud_cover, numbers[4] AS rain_mm,
       list_aggregate(doc ->> '$.weather[*].main', 'string_agg', ',') AS sky
FROM read
