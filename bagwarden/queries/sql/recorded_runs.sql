-- The runs of the history, each with its neighbours.
SELECT *, lag(fixity_date) OVER by_date AS previous_date, lead(fixity_date) OVER by_date AS next_date
FROM (SELECT DISTINCT bucket, bag, fixity_date FROM file_records)
WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
WINDOW by_date AS (PARTITION BY bucket, bag ORDER BY fixity_date)
