-- uses: known_runs
SELECT bucket, bag, due_at, max(fixity_date) FILTER (fixity_date < due_at) AS last_run,
       min(fixity_date) FILTER (fixity_date > due_at) AS next_run
FROM (SELECT *, make_timestamptz(2024, unnest(range(1, 13)), 1, 8, 0, 0, 'UTC') AS due_at FROM known_runs)
WHERE bucket IN (SELECT bucket FROM archive_buckets WHERE audit_schedule IS NOT NULL)
GROUP BY bucket, bag, due_at
HAVING last_run IS NOT NULL AND NOT bool_or(fixity_date >= due_at AND fixity_date < due_at + INTERVAL 24 HOUR)
