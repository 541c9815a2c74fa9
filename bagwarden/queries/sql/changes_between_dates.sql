-- uses: file_states
WITH states AS (
    SELECT bucket, bag, file_name, max(file_md5sum) FILTER (is_old) AS old_md5sum,
           max(file_md5sum) FILTER (NOT is_old) AS new_md5sum
    FROM file_states
    JOIN (VALUES (TIMESTAMPTZ '2024-04-15 00:00:00+00', true), (TIMESTAMPTZ '2024-10-15 00:00:00+00', false))
         moments(moment, is_old)
      ON fixity_date <= moment AND coalesce(next_date > moment, true)
    GROUP BY ALL)
SELECT *, CASE WHEN old_md5sum IS NULL THEN 'FILE_CREATED' WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
               ELSE 'NEW_VERSION_UPLOADED' END AS operation
FROM states
WHERE old_md5sum IS DISTINCT FROM new_md5sum
