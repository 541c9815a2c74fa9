-- uses: manifest_rows
SELECT * EXCLUDE (next_date) FROM manifest_rows
WHERE fixity_date <= TIMESTAMPTZ '2024-07-15 00:00:00+00'
  AND (next_date IS NULL OR next_date > TIMESTAMPTZ '2024-07-15 00:00:00+00')
