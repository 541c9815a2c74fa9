-- uses: file_changes, hex_checksums
WITH losses AS (
    SELECT bucket, bag, file_name, old_md5sum, max(fixity_date) AS lost_at
    FROM file_changes WHERE old_md5sum IS NOT NULL GROUP BY ALL),
copies AS (
    FROM (SELECT 'live' AS kind, id, bucket, name, updated, md5_hash FROM bucket_objects
          UNION SELECT 'archived', id, bucket, name, updated, md5_hash FROM archived_objects)
    JOIN hex_checksums ON encoded = md5_hash)
SELECT l.*, coalesce(kind, 'none') AS source_kind, id AS source_id
FROM losses l LEFT JOIN copies c ON c.hex = l.old_md5sum
QUALIFY 1 = row_number() OVER (
    PARTITION BY l.bucket, bag, file_name, old_md5sum
    ORDER BY c.bucket = l.bucket AND name = file_name DESC, c.bucket = l.bucket DESC, kind DESC, updated DESC, id)
