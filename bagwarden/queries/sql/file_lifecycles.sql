-- uses: file_steps
SELECT bucket, bag, file_name, min(fixity_date) AS first_seen, max(fixity_date) AS last_seen,
       count(*) AS runs_seen, count(DISTINCT file_md5sum) AS contents,
       arg_max(file_md5sum, fixity_date) AS last_md5sum,
       count(*) FILTER (next_date IS NOT NULL AND next_md5sum IS NULL) AS disappearances,
       bool_or(next_date IS NULL) AS is_current
FROM file_steps
GROUP BY ALL
