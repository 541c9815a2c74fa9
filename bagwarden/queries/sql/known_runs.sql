-- The runs of the history and the run log together.
SELECT * FROM (SELECT bucket, bag, fixity_date FROM file_records UNION FROM run_log)
WHERE COLUMNS(*) IS NOT NULL
