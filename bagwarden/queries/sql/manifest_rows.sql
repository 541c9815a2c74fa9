-- What each run would contribute to a manifest.
-- uses: recorded_runs
SELECT DISTINCT bucket, bag, file_name, file_size, file_updated_date, fixity_date, file_md5sum, next_date
FROM file_records JOIN recorded_runs USING (bucket, bag, fixity_date)
WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
