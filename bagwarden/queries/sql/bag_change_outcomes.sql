-- The exact columns of predict_bag_changes.
-- uses: recorded_runs, operation_counts
SELECT bucket, bag, count(*) FILTER (changing AND fixity_date < cut) AS past_changes,
       bool_or(changing AND fixity_date >= cut AND fixity_date < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS changed
FROM (
    SELECT *, previous_date IS NOT NULL AND created + deleted + new_versions > 0 AS changing,
           TIMESTAMPTZ '2024-10-01 00:00:00+00' AS cut
    FROM recorded_runs JOIN operation_counts USING (bucket, bag, fixity_date))
GROUP BY bucket, bag
HAVING bool_or(fixity_date < cut)
