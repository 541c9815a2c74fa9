-- uses: bag_files, decode_checksums
WITH hashed_runs AS (
    SELECT bucket, bag, fixity_date FROM file_records
    EXCEPT SELECT bucket, bag, fixity_date FROM file_records WHERE file_crc32c IS NULL OR file_md5sum IS NULL),
blocked AS (
    SELECT bucket, bag, count(*) AS files, sum(size)::BIGINT AS bytes, count(*) FILTER (status != 'ok') AS bad_files,
           min(updated) FILTER (status != 'ok') AS first_bad_upload,
           (SELECT max(fixity_date) FROM file_records r WHERE r.bucket = f.bucket AND r.bag = f.bag) AS last_run,
           (SELECT max(fixity_date) FROM hashed_runs r WHERE r.bucket = f.bucket AND r.bag = f.bag) AS last_hashed_run
    FROM bag_files f JOIN decode_checksums USING (bucket, name)
    GROUP BY f.bucket, f.bag
    HAVING bad_files > 0)
SELECT *, if(last_hashed_run > first_bad_upload, last_hashed_run, first_bad_upload) AS blocked_since FROM blocked
