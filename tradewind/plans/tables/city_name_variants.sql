-- uses: stored_rows
WITH counted AS (
    SELECT country, city_name, count(*) AS row_count,
           regexp_replace(trim(lower(strip_accents(city_name)), ' '), ' +', ' ', 'g') AS folded
    FROM stored_rows GROUP BY country, city_name
)
SELECT country, city_name, first_value(city_name) OVER (alike ORDER BY row_count DESC, city_name) AS usual_name,
       row_count, count(*) OVER alike AS spellings
FROM counted
WHERE folded <> ''
WINDOW alike AS (PARTITION BY country, folded)
QUALIFY spellings > 1
