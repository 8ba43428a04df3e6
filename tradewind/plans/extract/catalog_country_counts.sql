WITH names AS (SELECT country, name, count(*) AS entries FROM city_catalog GROUP BY ALL)
SELECT country, topic,
       coalesce(sum(entries) FILTER (name IS NOT NULL), 0)::BIGINT AS requests,
       count(name) AS distinct_names,
       requests - distinct_names AS repeated_requests,
       coalesce(sum(entries) FILTER (name IS NULL), 0)::BIGINT AS nameless_entries,
       first(name ORDER BY entries DESC, name) FILTER (name IS NOT NULL) AS top_name,
       coalesce(max(entries) FILTER (name IS NOT NULL), 0) AS top_name_entries
FROM country_regions LEFT JOIN names USING (country)
GROUP BY country, topic
