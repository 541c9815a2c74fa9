WITH sightings AS (
    SELECT bucket, bag, file_name, file_updated_date, fixity_date, min(file_md5sum) AS md5
    FROM file_records GROUP BY ALL HAVING count(DISTINCT file_md5sum) = 1)
SELECT * EXCLUDE (md5), lag(fixity_date) OVER by_date AS previous_date, lag(md5) OVER by_date AS old_md5sum,
       md5 AS new_md5sum
FROM (FROM sightings WHERE COLUMNS(*) IS NOT NULL)
WINDOW by_date AS (PARTITION BY bucket, bag, file_name, file_updated_date ORDER BY fixity_date)
QUALIFY old_md5sum != new_md5sum
