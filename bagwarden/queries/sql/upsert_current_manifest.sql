-- uses: file_states, scheduled_bucket_audit
WITH stored AS (FROM file_states WHERE next_date IS NULL)
SELECT bucket, bag, file_name, file_md5sum, fixity_date, 'untouched' AS action
FROM stored ANTI JOIN scheduled_bucket_audit USING (bucket, bag)
UNION ALL
SELECT bucket, bag, file_name, a.file_md5sum, a.fixity_date,
       CASE WHEN s.file_md5sum IS NULL THEN 'inserted' WHEN a.file_md5sum IS NULL THEN 'deleted'
            WHEN s.file_md5sum = a.file_md5sum THEN 'confirmed' ELSE 'updated' END
FROM (FROM stored SEMI JOIN scheduled_bucket_audit USING (bucket, bag)) s
FULL JOIN scheduled_bucket_audit a USING (bucket, bag, file_name)
