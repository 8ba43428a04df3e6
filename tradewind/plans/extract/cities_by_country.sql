-- uses: region_fanout
SELECT country, name FROM region_fanout
