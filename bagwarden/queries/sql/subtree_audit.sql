-- uses: discover_hidden_bags, audit_outcomes
WITH requests AS (
    SELECT bucket, '' AS start_prefix FROM bucket_objects UNION SELECT bucket, start_prefix FROM discover_hidden_bags),
stops AS (
    SELECT bucket, start_prefix, min(left(name, i)) AS stop
    FROM requests JOIN (SELECT bucket, name, unnest(range(length(name) + 1)) AS i FROM bucket_objects) USING (bucket)
    WHERE ends_with(left(name, i), 'data/') AND starts_with(name, start_prefix) AND i > length(start_prefix)
    GROUP BY bucket, start_prefix, name),
found AS (SELECT DISTINCT bucket, start_prefix, regexp_replace(stop, '/data/$', '') AS bag FROM stops)
SELECT found.*, coalesce(status, 'empty') AS status, coalesce(records, 0) AS records, coalesce(bytes, 0) AS bytes,
       TIMESTAMPTZ '2025-01-01 08:00:00+00' AS fixity_date
FROM found LEFT JOIN audit_outcomes USING (bucket, bag)
