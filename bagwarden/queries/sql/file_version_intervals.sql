-- uses: file_steps
SELECT bucket, bag, file_name, valid_from, file_md5sum, max(fixity_date) AS last_confirmed,
       arg_max_null(next_date, fixity_date) AS valid_to, count(*) AS runs
FROM (
    SELECT *, max(fixity_date) FILTER (previous_md5sum IS DISTINCT FROM file_md5sum)
              OVER (PARTITION BY bucket, bag, file_name ORDER BY fixity_date) AS valid_from
    FROM file_steps)
GROUP BY ALL
