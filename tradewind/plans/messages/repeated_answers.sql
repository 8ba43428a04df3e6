-- uses: observations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY topic, country, city_name, time ORDER BY sent_at) AS copy_no
    FROM observations
)
SELECT topic, country, sent_at::DATE AS day, count(*) AS observations, count(*) FILTER (copy_no > 1) AS repeats
FROM numbered
GROUP BY ALL
