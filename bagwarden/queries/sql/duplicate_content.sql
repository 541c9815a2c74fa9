-- uses: objects
SELECT md5_hex, size, count(*) AS copies, count(DISTINCT bucket) AS buckets,
       size * (copies - buckets) AS spare_bytes, min(updated) AS first_updated
FROM objects
WHERE size > 0 AND md5_hex IS NOT NULL
GROUP BY md5_hex, size
HAVING copies > 1
