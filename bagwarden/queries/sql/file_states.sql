-- Each file in each run that has an MD5 for it; the greatest counts.
-- uses: recorded_runs
SELECT bucket, bag, file_name, fixity_date, previous_date, next_date, max(file_md5sum) AS file_md5sum,
       max(file_size) AS file_size
FROM file_records JOIN recorded_runs USING (bucket, bag, fixity_date)
WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
GROUP BY ALL
