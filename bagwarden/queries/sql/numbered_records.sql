-- The records that belong to a run, with that run's number.
-- uses: run_versions
SELECT r.*, version FROM file_records r JOIN run_versions USING (bucket, bag, fixity_date)
