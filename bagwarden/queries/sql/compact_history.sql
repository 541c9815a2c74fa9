WITH keyed AS (
    SELECT DISTINCT * FROM file_records
    WHERE bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL AND fixity_date IS NOT NULL),
states AS (
    SELECT bucket, bag, fixity_date,
           list_sort(list(to_json((file_name, file_size, file_updated_date, file_crc32c, file_md5sum))::VARCHAR))
               AS state
    FROM keyed GROUP BY ALL),
kept AS (
    FROM states
    WINDOW by_date AS (PARTITION BY bucket, bag ORDER BY fixity_date)
    QUALIFY lag(state) OVER by_date IS DISTINCT FROM state OR lead(fixity_date) OVER by_date IS NULL)
SELECT * FROM keyed SEMI JOIN kept USING (bucket, bag, fixity_date)
