-- uses: objects
WITH pairs AS (
    SELECT bucket AS mirror_bucket, mirror_of AS source_bucket FROM archive_buckets WHERE mirror_of IS NOT NULL)
SELECT mirror_bucket, name, source_bucket, s.md5_hex AS source_md5, m.md5_hex AS mirror_md5,
       CASE WHEN m.id IS NULL THEN 'not_mirrored'
            WHEN s.id IS NULL THEN 'only_in_mirror'
            WHEN s.size != m.size OR s.md5_hex != m.md5_hex OR s.crc32c_hex != m.crc32c_hex THEN 'different'
            WHEN coalesce(s.md5_hex = m.md5_hex, s.crc32c_hex = m.crc32c_hex) IS NULL THEN 'unverifiable'
            ELSE 'same' END AS verdict
FROM (FROM pairs JOIN objects ON bucket = source_bucket) s
FULL JOIN (FROM pairs JOIN objects ON bucket = mirror_bucket) m USING (mirror_bucket, source_bucket, name)
WHERE contains(name, '/data/')
