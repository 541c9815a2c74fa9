-- uses: discover_bags, failed_bags, manifest_lines
SELECT bucket, bag, bag || '/manifest-md5sum.txt' AS manifest_name, files, strlen(body) AS bytes,
       md5(body) AS manifest_md5
FROM (
    SELECT bucket, bag, count(line) AS files, coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') AS body
    FROM discover_bags ANTI JOIN failed_bags USING (bucket, bag) LEFT JOIN manifest_lines USING (bucket, bag)
    GROUP BY ALL)
