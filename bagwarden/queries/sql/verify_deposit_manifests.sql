-- uses: objects
WITH pieces AS (
    SELECT deposit_id, bucket, bag, unnest(parts) AS piece, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM deposit_manifests)
    UNION ALL
    SELECT deposit_id, bucket, bag, 'unreadable', 0 FROM deposit_manifests WHERE body IS NULL),
lines AS (
    SELECT *, regexp_replace(piece, '\r$', '') AS line,
           nullif(regexp_extract(line, '(?s)^[0-9a-fA-F]{32}[ \t]+([^ \t].*)$', 1), '') AS path
    FROM pieces),
claims AS (
    SELECT deposit_id, line_no, bucket,
           bag || '/' || replace(replace(replace(path, '%0A', chr(10)), '%0D', chr(13)), '%25', '%') AS name,
           if(path IS NULL, NULL, lower(left(line, 32))) AS expected_md5
    FROM lines WHERE line != '')
SELECT deposit_id, line_no, name, expected_md5, md5_hex AS listed_md5,
       CASE WHEN name IS NULL THEN 'malformed' WHEN id IS NULL THEN 'missing'
            WHEN md5_hex IS NULL THEN 'unverifiable' WHEN md5_hex != expected_md5 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM claims LEFT JOIN objects USING (bucket, name)
