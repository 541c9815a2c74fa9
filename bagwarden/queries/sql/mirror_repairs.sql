-- uses: compare_mirrors, objects
WITH audited AS (
    SELECT o.bucket, o.name, first(file_md5sum ORDER BY fixity_date, file_md5sum) AS md5
    FROM objects o JOIN file_records r ON r.bucket = o.bucket AND file_name = name AND file_updated_date = updated
    WHERE fixity_date IS NOT NULL AND file_md5sum IS NOT NULL
    GROUP BY ALL)
SELECT c.* EXCLUDE (verdict), s.md5 AS audited_md5, m.md5 AS mirror_audited_md5,
       CASE WHEN source_md5 = if(verdict = 'different', s.md5, coalesce(s.md5, source_md5)) THEN 'copy_to_mirror'
            WHEN source_md5 IS NOT NULL AND mirror_md5 = s.md5 THEN 'restore_source'
            ELSE 'review' END AS action
FROM compare_mirrors c
LEFT JOIN audited s ON s.bucket = source_bucket AND s.name = c.name
LEFT JOIN audited m ON m.bucket = mirror_bucket AND m.name = c.name
WHERE verdict IN ('not_mirrored', 'different')
