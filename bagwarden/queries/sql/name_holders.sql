-- Each bag that ever recorded a name, with the number and date of its last run.
-- uses: run_versions
SELECT bucket, bag, file_name, max(version) AS runs, max(v.fixity_date) AS last_run
FROM (SELECT DISTINCT bucket, bag, file_name FROM file_records WHERE file_name IS NOT NULL)
JOIN run_versions v USING (bucket, bag)
GROUP BY ALL
