-- uses: current_manifest_scoped
SELECT * FROM current_manifest_scoped m
WHERE NOT EXISTS (FROM run_log r WHERE r.bucket = m.bucket AND r.bag = m.bag AND r.fixity_date > m.fixity_date)
