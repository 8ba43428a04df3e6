-- uses: conform_types
SELECT * FROM conform_types
