-- The true values of what approx_distinct_content estimates.
SELECT bucket, month_start, count(*) AS records, count(DISTINCT file_name) AS names,
       count(DISTINCT file_md5sum) AS contents
FROM (SELECT *, date_trunc('month', fixity_date AT TIME ZONE 'UTC')::DATE AS month_start FROM file_records)
WHERE bucket IS NOT NULL AND fixity_date IS NOT NULL
GROUP BY CUBE (bucket, month_start)
