-- uses: recorded_runs
SELECT id, bucket, name, updated, archived_at,
       (SELECT count(*) FROM recorded_runs r
        WHERE r.bucket = a.bucket AND starts_with(a.name, r.bag || '/data/')
          AND r.fixity_date >= a.updated AND r.fixity_date < a.archived_at) AS runs_missed
FROM archived_objects a
WHERE contains(name, '/data/') AND NOT EXISTS (
    FROM file_records r WHERE r.bucket = a.bucket AND r.file_name = a.name AND r.file_updated_date = a.updated)
