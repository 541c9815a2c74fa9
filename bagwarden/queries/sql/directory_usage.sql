WITH stored AS (
    SELECT DISTINCT bucket, name, size, true AS live FROM bucket_objects
    UNION ALL SELECT bucket, name, size, false FROM archived_objects)
SELECT bucket, left(name, i) AS prefix,
       count(*) FILTER (live) AS live_objects, sum(if(live, size, 0))::BIGINT AS live_bytes,
       count(*) FILTER (NOT live) AS archived_versions, sum(if(live, 0, size))::BIGINT AS archived_bytes
FROM (SELECT *, unnest(generate_series(0, length(name))) AS i FROM stored)
WHERE i = 0 OR substr(name, i, 1) = '/'
GROUP BY ALL
