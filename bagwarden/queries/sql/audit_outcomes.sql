-- How a strict audit of each bag with files would end.
-- uses: payload
SELECT bucket, bag, if(bool_or(crc32c_hex IS NULL OR md5_hex IS NULL), 'failed', 'written') AS status,
       if(status = 'written', count(*), 0) AS records, if(status = 'written', sum(size), 0)::BIGINT AS bytes
FROM payload
GROUP BY bucket, bag
