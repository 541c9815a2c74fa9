-- uses: objects
SELECT bucket, true_bag AS bag, row_number() OVER (PARTITION BY bucket, true_bag ORDER BY name) AS line_no,
       md5_hex || '  ' || replace(replace(replace(
           substr(name, length(true_bag) + 2), '%', '%25'), chr(13), '%0D'), chr(10), '%0A') AS line
FROM objects
WHERE true_bag IS NOT NULL AND NOT ends_with(name, '/')
QUALIFY bool_and(md5_hex IS NOT NULL) OVER (PARTITION BY bucket, true_bag)
