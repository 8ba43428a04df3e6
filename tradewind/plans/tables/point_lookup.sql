-- uses: stored_rows
SELECT * FROM stored_rows WHERE id = 1
