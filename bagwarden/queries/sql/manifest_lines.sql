-- uses: scheduled_bucket_audit
SELECT bucket, bag, row_number() OVER (PARTITION BY bucket, bag ORDER BY file_name) AS line_no,
       file_name || chr(9) || file_md5sum AS line
FROM scheduled_bucket_audit
