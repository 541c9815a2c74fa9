-- uses: recorded_runs, run_versions
SELECT r.bucket, r.bag, r.fixity_date, count(DISTINCT p.file_name) AS skipped_files,
       min(p.file_name) AS first_skipped, min(v.files) AS recorded_files
FROM recorded_runs r
JOIN run_versions v USING (bucket, bag, fixity_date)
JOIN file_records p ON p.bucket = r.bucket AND p.bag = r.bag AND p.fixity_date = r.previous_date
JOIN file_records n
    ON n.bucket = r.bucket AND n.bag = r.bag AND n.fixity_date = r.next_date AND n.file_name = p.file_name
    AND n.file_md5sum = p.file_md5sum AND n.file_updated_date = p.file_updated_date
ANTI JOIN file_records own
    ON own.bucket = r.bucket AND own.bag = r.bag AND own.fixity_date = r.fixity_date
    AND own.file_name = p.file_name
GROUP BY ALL
