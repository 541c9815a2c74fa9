-- uses: file_states, payload, discover_bags
WITH recorded AS (
    SELECT bucket, bag, file_name, file_md5sum AS recorded_md5 FROM file_states WHERE next_date IS NULL),
listed AS (
    SELECT bucket, bag, name AS file_name, md5_hex AS listed_md5, id FROM payload
    SEMI JOIN (SELECT bucket, bag FROM recorded UNION SELECT bucket, bag FROM discover_bags) USING (bucket, bag))
SELECT bucket, bag, file_name, recorded_md5, listed_md5,
       CASE WHEN id IS NULL THEN 'missing' WHEN listed_md5 IS NULL THEN 'unverifiable'
            WHEN recorded_md5 IS NULL THEN 'new' ELSE 'changed' END AS drift
FROM recorded FULL JOIN listed USING (bucket, bag, file_name)
WHERE NOT coalesce(recorded_md5 = listed_md5, false)
