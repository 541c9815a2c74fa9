-- The CRC-32C is computed bit by bit; 2197175160 is its bit-reversed polynomial.
-- uses: objects
WITH actual AS (
    SELECT bucket, name, octet_length(content) AS actual_size, md5(content) AS actual_md5,
           printf('%08x', xor(4294967295, list_reduce(
               flatten([[('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0]
                        FOR pair IN regexp_extract_all(hex(content), '..')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 2197175160),
               4294967295))) AS actual_crc32c
    FROM object_contents)
SELECT actual.*,
       CASE WHEN actual_size IS NULL THEN 'unreadable'
            WHEN id IS NULL THEN 'unlisted'
            WHEN size != actual_size THEN 'size_mismatch'
            WHEN md5_hex != actual_md5 OR crc32c_hex != actual_crc32c THEN 'checksum_mismatch'
            WHEN coalesce(md5_hex, crc32c_hex) IS NULL THEN 'unverifiable'
            ELSE 'ok' END AS verdict
FROM actual LEFT JOIN objects USING (bucket, name)
