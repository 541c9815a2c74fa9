-- uses: run_versions, numbered_records
WITH md5s AS (SELECT file_name, version, list(DISTINCT file_md5sum) AS found FROM numbered_records GROUP BY ALL),
sides AS (
    SELECT bucket, bag, f.file_name, fixity_date,
           (SELECT found FROM md5s m WHERE (m.file_name, m.version) = (f.file_name, v.version - 1)) AS olds,
           (SELECT found FROM md5s m WHERE (m.file_name, m.version) = (f.file_name, v.version)) AS news
    FROM (SELECT bucket, bag, file_name FROM file_records WHERE file_name IS NOT NULL GROUP BY ALL) f
    JOIN run_versions v USING (bucket, bag))
SELECT bucket, bag, file_name, fixity_date, old_md5sum, new_md5sum,
       CASE WHEN old_md5sum IS NULL THEN 'FILE_CREATED' WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
            WHEN old_md5sum != new_md5sum THEN 'NEW_VERSION_UPLOADED' ELSE '' END AS operation
FROM (SELECT *, unnest(coalesce(news, [NULL])) AS new_md5sum
      FROM (SELECT *, unnest(coalesce(olds, [NULL])) AS old_md5sum FROM sides))
WHERE coalesce(old_md5sum, new_md5sum) IS NOT NULL
