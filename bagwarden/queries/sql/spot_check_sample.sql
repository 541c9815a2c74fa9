-- uses: objects
SELECT bucket, true_bag AS bag, name, size,
       row_number() OVER (PARTITION BY bucket, true_bag ORDER BY sha256('2025-01/' || bucket || '/' || name), name)
           AS draw_no,
       count(*) OVER (PARTITION BY bucket, true_bag) AS bag_size
FROM objects
WHERE true_bag IS NOT NULL AND NOT ends_with(name, '/')
QUALIFY draw_no <= ceil(bag_size / 20)
