-- uses: observations
SELECT country, city_name, max(sent_at) AS last_sent_at, count(*) AS observations,
       floor(epoch(max(max(sent_at)) OVER () - max(sent_at)))::BIGINT AS silent_seconds
FROM observations
GROUP BY country, city_name
QUALIFY epoch(max(max(sent_at)) OVER () - max(sent_at)) > 86400
