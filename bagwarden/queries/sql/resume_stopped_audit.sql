-- uses: discover_bags, known_runs, audit_outcomes
WITH done AS (
    SELECT DISTINCT bucket, bag, 'already_done' AS status, 0 AS records
    FROM known_runs WHERE fixity_date >= TIMESTAMPTZ '2024-12-01 08:00:00+00')
SELECT bucket, bag, coalesce(done.status, o.status, 'empty') AS status,
       coalesce(done.records, o.records, 0) AS records
FROM discover_bags LEFT JOIN done USING (bucket, bag) LEFT JOIN audit_outcomes o USING (bucket, bag)
