-- uses: bag_overlaps
WITH sizes AS (SELECT a AS holder, common AS size FROM bag_overlaps WHERE a = b)
SELECT a.bucket AS bucket_a, a.bag AS bag_a, b.bucket AS bucket_b, b.bag AS bag_b,
       common / (x.size + y.size - common) AS similarity
FROM bag_overlaps JOIN sizes x ON x.holder = a JOIN sizes y ON y.holder = b
WHERE a < b AND similarity >= 0.8
