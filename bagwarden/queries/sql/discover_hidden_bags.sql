-- uses: objects, payload
WITH stops AS (
    SELECT DISTINCT bucket, stop AS start_prefix, regexp_extract(name, '(?s)^.*?data/.*?data/') AS second
    FROM objects),
bags AS (
    SELECT bucket, start_prefix, regexp_replace(second, '/data/$', '') AS bag,
           NOT ends_with(second, '/data/') AS pseudo
    FROM stops WHERE second != '')
SELECT bucket, start_prefix, bag, pseudo, count(name) AS files
FROM bags LEFT JOIN payload USING (bucket, bag)
GROUP BY ALL
