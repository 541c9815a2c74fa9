-- uses: file_steps
WITH gone AS (
    SELECT bucket, bag, next_date AS fixity_date, file_md5sum, min(file_name) AS old_name
    FROM file_steps WHERE next_md5sum IS NULL GROUP BY ALL HAVING count(*) = 1),
arrived AS (
    SELECT bucket, bag, fixity_date, file_md5sum, min(file_name) AS new_name
    FROM file_steps WHERE previous_md5sum IS NULL GROUP BY ALL HAVING count(*) = 1)
SELECT * FROM gone NATURAL JOIN arrived WHERE file_md5sum != md5('')
