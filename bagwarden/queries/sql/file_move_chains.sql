-- uses: file_moves
WITH RECURSIVE successors AS (
    SELECT bucket, bag, file_md5sum, m.fixity_date AS final_date, min(later.fixity_date) AS next_date,
           arg_min(later.new_name, later.fixity_date) AS next_name
    FROM file_moves m JOIN file_moves later USING (bucket, bag, file_md5sum)
    WHERE later.old_name = m.new_name AND later.fixity_date > m.fixity_date
    GROUP BY ALL),
chains AS (
    SELECT bucket, bag, fixity_date, file_md5sum, old_name, new_name AS final_name, fixity_date AS final_date,
           1::BIGINT AS moves
    FROM file_moves
    UNION ALL
    SELECT bucket, bag, fixity_date, file_md5sum, old_name, next_name, next_date, moves + 1
    FROM chains JOIN successors USING (bucket, bag, file_md5sum, final_date))
SELECT * FROM chains ANTI JOIN successors USING (bucket, bag, file_md5sum, final_date)
