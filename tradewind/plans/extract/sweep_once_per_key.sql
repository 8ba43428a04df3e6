-- uses: extract_sweep
SELECT * FROM extract_sweep
