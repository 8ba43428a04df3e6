-- uses: pooled_readings
SELECT * FROM pooled_readings WHERE temperature BETWEEN -90 AND 60
