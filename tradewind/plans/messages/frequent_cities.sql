-- uses: observations
SELECT country, city_name, count(*) AS estimated_observations, (sum(count(*)) OVER ())::BIGINT AS total_observations
FROM observations
GROUP BY country, city_name
QUALIFY 100 * estimated_observations >= total_observations
