-- uses: recorded_runs
WITH seen AS (FROM file_records JOIN recorded_runs USING (bucket, bag, fixity_date) WHERE file_name IS NOT NULL)
SELECT DISTINCT *,
       CASE WHEN old_md5sum IS NULL THEN 'FILE_CREATED' WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
            WHEN old_md5sum != new_md5sum THEN 'NEW_VERSION_UPLOADED' ELSE '' END AS operation
FROM (SELECT bucket, bag, file_name, next_date AS fixity_date, file_md5sum AS old_md5sum FROM seen)
NATURAL FULL JOIN (SELECT bucket, bag, file_name, fixity_date, file_md5sum AS new_md5sum FROM seen)
WHERE fixity_date IS NOT NULL AND coalesce(old_md5sum, new_md5sum) IS NOT NULL
