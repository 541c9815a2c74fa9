-- File states with the MD5s that the neighbouring runs have for the file.
-- uses: file_states
SELECT s.*, p.file_md5sum AS previous_md5sum, n.file_md5sum AS next_md5sum
FROM file_states s
LEFT JOIN file_states p
    ON p.bucket = s.bucket AND p.bag = s.bag AND p.file_name = s.file_name AND p.fixity_date = s.previous_date
LEFT JOIN file_states n
    ON n.bucket = s.bucket AND n.bag = s.bag AND n.file_name = s.file_name AND n.fixity_date = s.next_date
