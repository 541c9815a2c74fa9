-- uses: objects
WITH files AS (
    SELECT *, md5_hex IS NOT NULL AND NOT EXISTS (
        FROM objects other WHERE other.md5_hex = o.md5_hex AND other.size = o.size AND other.bucket != o.bucket)
        AS single
    FROM objects o WHERE size > 0 AND true_bag IS NOT NULL)
SELECT bucket, true_bag AS bag, count(*) AS files, count(*) FILTER (single) AS single_files,
       sum(if(single, size, 0))::BIGINT AS single_bytes, count(*) FILTER (md5_hex IS NULL) AS unknown_files
FROM files
GROUP BY bucket, true_bag
HAVING single_files + unknown_files > 0
