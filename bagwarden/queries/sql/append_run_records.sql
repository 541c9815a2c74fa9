-- uses: scheduled_bucket_audit
SELECT bucket, bag, fixity_date, count(*) AS records, count(added) AS appended,
       coalesce(sum(file_size), 0)::BIGINT AS bytes
FROM (SELECT *, NULL AS added FROM file_records UNION ALL SELECT *, 1 FROM scheduled_bucket_audit)
GROUP BY ALL
