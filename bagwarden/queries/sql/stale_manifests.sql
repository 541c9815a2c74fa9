-- uses: publish_bag_manifests, objects
SELECT p.bucket, bag, manifest_md5 AS expected_md5, md5_hex AS stored_md5, updated AS written_at,
       CASE WHEN id IS NULL THEN 'missing' WHEN md5_hex IS NULL THEN 'unverifiable' ELSE 'stale' END AS verdict
FROM publish_bag_manifests p LEFT JOIN objects o ON o.bucket = p.bucket AND o.name = p.manifest_name
WHERE manifest_md5 IS DISTINCT FROM md5_hex
