-- Each listed object once, with decoded checksums, the prefix where discovery stops, and its true bag.
-- uses: hex_checksums
SELECT DISTINCT o.*, crc.hex AS crc32c_hex, md5.hex AS md5_hex,
       nullif(regexp_extract(name, '(?s)^.*?data/'), '') AS stop,
       nullif(regexp_extract(name, '(?s)^(.+?)/data/', 1), '') AS true_bag
FROM bucket_objects o
LEFT JOIN hex_checksums crc ON crc.encoded = o.crc32c
LEFT JOIN hex_checksums md5 ON md5.encoded = o.md5_hash
