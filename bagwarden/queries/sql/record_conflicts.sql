SELECT bucket, bag, file_name, fixity_date, count(*) AS records,
       count(DISTINCT (file_size, file_updated_date, file_crc32c, file_md5sum)) AS variants,
       concat_ws(',', if(count(DISTINCT [file_size]) > 1, 'file_size', NULL),
                 if(count(DISTINCT [file_updated_date]) > 1, 'file_updated_date', NULL),
                 if(count(DISTINCT [file_crc32c]) > 1, 'file_crc32c', NULL),
                 if(count(DISTINCT [file_md5sum]) > 1, 'file_md5sum', NULL)) AS differing
FROM file_records
WHERE bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL AND fixity_date IS NOT NULL
GROUP BY bucket, bag, file_name, fixity_date
HAVING count(*) > 1
