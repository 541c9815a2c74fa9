SELECT file_md5sum, count(DISTINCT file_size) AS sizes, count(DISTINCT file_crc32c) AS crcs,
       min(file_size) AS min_size, max(file_size) AS max_size,
       count(DISTINCT (bucket, file_name)) FILTER (bucket IS NOT NULL AND file_name IS NOT NULL) AS files
FROM file_records
WHERE file_md5sum IS NOT NULL
GROUP BY file_md5sum
HAVING sizes > 1 OR crcs > 1
