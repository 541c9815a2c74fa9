-- uses: known_runs
WITH manifests AS (
    SELECT bucket, bag, body, max(fixity_date) AS fixity_date
    FROM stored_manifests JOIN known_runs USING (bucket)
    WHERE name = bag || '/manifest-md5sum.txt' AND fixity_date <= updated AND body IS NOT NULL
    GROUP BY ALL),
listed AS (
    SELECT bucket, bag, line[:-34] AS file_name, fixity_date, list(line[-32:]) AS in_manifest
    FROM (SELECT bucket, bag, fixity_date, unnest(string_split(body, chr(10))) AS line FROM manifests)
    WHERE regexp_full_match(line, '.+\t[0-9a-f]{32}')
    GROUP BY ALL),
recorded AS (
    SELECT bucket, bag, file_name, fixity_date, list(file_md5sum) AS in_records
    FROM file_records SEMI JOIN manifests USING (bucket, bag, fixity_date)
    WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
    GROUP BY ALL)
SELECT bucket, bag, file_name, fixity_date, list_max(in_manifest) AS manifest_md5sum,
       list_max(in_records) AS recorded_md5sum,
       if(in_records IS NULL, 'not_recorded', if(in_manifest IS NULL, 'not_in_manifest', 'different')) AS finding
FROM listed FULL JOIN recorded USING (bucket, bag, file_name, fixity_date)
WHERE list_has_any(in_manifest, in_records) IS NOT TRUE
