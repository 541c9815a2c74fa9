-- uses: recorded_runs, file_operations_scoped
SELECT bucket, bag, fixity_date,
       count(*) FILTER (operation = 'FILE_CREATED') AS created,
       count(*) FILTER (operation = 'FILE_DELETED') AS deleted,
       count(*) FILTER (operation = 'NEW_VERSION_UPLOADED') AS new_versions,
       count(*) FILTER (operation = '') AS unchanged,
       avg((operation != '')::INT) AS change_share
FROM recorded_runs LEFT JOIN file_operations_scoped USING (bucket, bag, fixity_date)
GROUP BY ALL
