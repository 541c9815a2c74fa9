-- uses: name_holders, numbered_records
SELECT DISTINCT h.bucket, h.bag, h.file_name, file_size, file_updated_date, last_run AS fixity_date, file_md5sum
FROM name_holders h JOIN numbered_records r ON r.file_name = h.file_name AND r.version = h.runs
WHERE file_md5sum IS NOT NULL
  AND NOT EXISTS (FROM name_holders other WHERE other.file_name = h.file_name AND other.runs > h.runs)
