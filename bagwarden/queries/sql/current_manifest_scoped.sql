-- uses: manifest_rows
SELECT * EXCLUDE (next_date) FROM manifest_rows WHERE next_date IS NULL
