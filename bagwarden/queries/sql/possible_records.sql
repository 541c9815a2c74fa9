-- The records that an audit of any bag would make.
-- uses: payload
SELECT bucket, bag, name AS file_name, size AS file_size, updated AS file_updated_date,
       crc32c_hex AS file_crc32c, md5_hex AS file_md5sum, TIMESTAMPTZ '2025-01-01 08:00:00+00' AS fixity_date
FROM payload
