SELECT bucket, prefix, regexp_replace(prefix, '[^/]*/$', '') AS parent,
       len(string_split(prefix, '/')) - 1 AS depth
FROM (
    SELECT DISTINCT bucket, left(name, i) AS prefix
    FROM (SELECT bucket, name, unnest(generate_series(1, length(name))) AS i FROM bucket_objects)
    WHERE substr(name, i, 1) = '/')
