-- The bags that a strict audit fails.
-- uses: payload
SELECT DISTINCT bucket, bag FROM payload WHERE crc32c_hex IS NULL OR md5_hex IS NULL
