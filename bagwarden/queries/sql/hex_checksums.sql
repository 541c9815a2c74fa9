-- Every decodable base64 checksum in the tables, with its hex form.
SELECT encoded, lower(hex(from_base64(translate(encoded, '-_', '+/')))) AS hex
FROM (
    SELECT crc32c AS encoded FROM bucket_objects
    UNION SELECT md5_hash FROM bucket_objects
    UNION SELECT crc32c FROM archived_objects
    UNION SELECT md5_hash FROM archived_objects
    UNION SELECT attributes['md5Hash'] FROM object_events)
WHERE length(encoded) % 4 = 0 AND regexp_full_match(encoded, '[A-Za-z0-9+/_-]+={0,2}')
