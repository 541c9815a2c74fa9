-- A family's least member has no lesser neighbour, so only such bags need to be followed.
-- uses: bag_overlaps, discover_bags_strict
WITH RECURSIVE reached AS (
    SELECT a AS origin, a AS member FROM bag_overlaps GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN bag_overlaps ON a = member),
heads AS (
    SELECT bucket, bag, coalesce(min(origin), {'bucket': bucket, 'bag': bag}) AS head
    FROM discover_bags_strict LEFT JOIN reached ON member = {'bucket': bucket, 'bag': bag}
    GROUP BY bucket, bag)
SELECT bucket, bag, head.bucket AS family_bucket, head.bag AS family_bag,
       count(*) OVER (PARTITION BY head) AS family_size
FROM heads
