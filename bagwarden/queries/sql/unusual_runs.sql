-- uses: known_runs
WITH runs AS (
    SELECT *, lead(fixity_date) OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS next_date FROM known_runs),
states AS (
    SELECT bucket, bag, file_name, fixity_date, next_date, max(file_updated_date) AS updated,
           if(count(DISTINCT file_md5sum) = 1, max(file_md5sum), NULL) AS md5
    FROM file_records JOIN runs USING (bucket, bag, fixity_date)
    WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
    GROUP BY ALL),
neighbours AS (
    SELECT s.*,
           arg_min(o, o.fixity_date) FILTER (o.fixity_date > s.fixity_date) AS later,
           arg_max(o, o.fixity_date) FILTER (o.fixity_date < s.fixity_date AND o.md5 IS NOT NULL) AS known,
           count(*) FILTER (o.next_date = s.fixity_date) > 0 AS stayed
    FROM states s JOIN states o ON o.bucket = s.bucket AND o.bag = s.bag AND o.file_name = s.file_name
    GROUP BY ALL),
fates AS (
    SELECT bucket, bag, next_date AS fixity_date, true AS held,
           if(later.fixity_date = next_date OR later.updated = updated, NULL, 'mass_deletion') AS fate
    FROM neighbours WHERE next_date IS NOT NULL
    UNION ALL
    SELECT bucket, bag, fixity_date, NOT stayed,
           if(md5 != known.md5, if(updated <= known.updated, 'tampering', 'mass_overwrite'), NULL)
    FROM neighbours WHERE stayed OR updated <= known.updated),
counts AS (
    SELECT bucket, bag, fixity_date, finding, count(*) FILTER (held) AS n, count(*) FILTER (fate = finding) AS k
    FROM (SELECT *, unnest(['mass_deletion', 'mass_overwrite', 'tampering']) AS finding FROM fates) GROUP BY ALL),
shares AS (
    SELECT *, k / n AS share,
           (sum(k) OVER of_bag - k + 50 * ((sum(k) OVER of_bucket + 0.5::DOUBLE) / (sum(n) OVER of_bucket + 1)))
               / (sum(n) OVER of_bag - n + 50) AS usual_share
    FROM counts
    WINDOW of_bag AS (PARTITION BY bucket, bag, finding), of_bucket AS (PARTITION BY bucket, finding))
SELECT bucket, bag, fixity_date, finding, n AS files_before, k AS files_affected, share, usual_share,
       round(if(share <= usual_share, 0,
                k * ln(share / usual_share) + if(k = n, 0, (n - k) * ln((1 - share) / (1 - usual_share)))), 4)
           AS surprise
FROM shares
WHERE k > 0 AND (finding = 'tampering' OR (surprise >= 6 AND share >= 0.3 AND k >= 3))
