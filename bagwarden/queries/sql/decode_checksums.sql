-- uses: objects
SELECT bucket, name, crc32c_hex, md5_hex,
       CASE WHEN (crc32c IS NOT NULL AND crc32c_hex IS NULL) OR (md5_hash IS NOT NULL AND md5_hex IS NULL)
                THEN 'undecodable'
            WHEN crc32c IS NULL OR md5_hash IS NULL THEN 'missing'
            ELSE 'ok' END AS status
FROM objects
