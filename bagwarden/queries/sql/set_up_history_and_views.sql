-- uses: current_manifest, file_operations
SELECT 'records' AS object_name, 'table' AS kind,
       'bucket,bag,file_name,file_size,file_updated_date,file_crc32c,file_md5sum,fixity_date' AS column_names,
       count(*) AS row_count
FROM file_records
UNION ALL
SELECT 'current_manifest', 'view', 'bucket,bag,file_name,file_size,file_updated_date,fixity_date,file_md5sum',
       count(*)
FROM current_manifest
UNION ALL
SELECT 'file_operations', 'view', 'bucket,bag,file_name,fixity_date,old_md5sum,new_md5sum,operation', count(*)
FROM file_operations
