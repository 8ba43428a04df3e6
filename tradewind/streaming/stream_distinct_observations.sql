-- uses: weather_etl
SELECT DISTINCT * FROM weather_etl
