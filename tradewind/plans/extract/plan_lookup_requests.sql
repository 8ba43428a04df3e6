-- uses: region_fanout
SELECT *, name || ',' || country AS q, 'en' AS lang FROM region_fanout
