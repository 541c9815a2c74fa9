-- uses: objects, bag_files, discover_bags
SELECT bucket, name, size,
       CASE WHEN contains(name, '/data/') THEN 'hidden_payload'
            WHEN ends_with(name, '/manifest-md5sum.txt') THEN 'manifest'
            WHEN EXISTS (FROM discover_bags b
                         WHERE b.bucket = o.bucket AND NOT pseudo AND starts_with(o.name, b.bag || '/'))
                THEN 'tag_file'
            ELSE 'stray' END AS reason
FROM objects o ANTI JOIN bag_files USING (bucket, name)
