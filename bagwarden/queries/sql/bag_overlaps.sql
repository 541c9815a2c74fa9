-- Every ordered pair of bags that share content, a bag with itself included, with the number of shared MD5s.
-- uses: objects
WITH contents AS (
    SELECT DISTINCT {'bucket': bucket, 'bag': true_bag} AS holder, md5_hex
    FROM objects WHERE size > 0 AND true_bag IS NOT NULL)
SELECT x.holder AS a, y.holder AS b, count(*) AS common
FROM contents x JOIN contents y USING (md5_hex)
GROUP BY ALL
