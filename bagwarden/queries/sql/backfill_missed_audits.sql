-- uses: missed_scheduled_audits, hex_checksums
WITH versions AS (
    SELECT *, 'live' AS source_kind FROM bucket_objects
    UNION ALL BY NAME SELECT *, 'archived' AS source_kind FROM archived_objects)
SELECT bucket, bag, name AS file_name, size AS file_size, updated AS file_updated_date, crc.hex AS file_crc32c,
       md5.hex AS file_md5sum, due_at AS fixity_date, source_kind
FROM missed_scheduled_audits JOIN versions USING (bucket)
LEFT JOIN hex_checksums crc ON crc.encoded = crc32c
LEFT JOIN hex_checksums md5 ON md5.encoded = md5_hash
WHERE starts_with(name, bag || '/data/') AND updated <= due_at AND (source_kind = 'live' OR due_at < archived_at)
QUALIFY row_number() OVER (PARTITION BY bucket, bag, name, due_at ORDER BY updated DESC, source_kind DESC, id) = 1
