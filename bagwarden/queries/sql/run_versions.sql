SELECT bucket, bag, fixity_date, row_number() OVER by_date AS version,
       lag(fixity_date) OVER by_date AS previous_date, count(*) AS records, count(DISTINCT file_name) AS files
FROM file_records
GROUP BY bucket, bag, fixity_date
WINDOW by_date AS (PARTITION BY bucket, bag ORDER BY fixity_date NULLS FIRST)
