-- uses: recorded_runs
WITH named AS (FROM file_records WHERE file_name IS NOT NULL AND fixity_date IS NOT NULL)
SELECT bucket, bag, file_name, fixity_date,
       CASE WHEN count(r.file_md5sum) > 0 THEN 'present' WHEN count(r.file_name) > 0 THEN 'unhashed'
            ELSE 'absent' END AS state,
       max(r.file_md5sum) AS file_md5sum
FROM (SELECT DISTINCT bucket, bag, file_name FROM named)
JOIN recorded_runs USING (bucket, bag)
LEFT JOIN named r USING (bucket, bag, file_name, fixity_date)
GROUP BY ALL
