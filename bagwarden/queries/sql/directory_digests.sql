-- Each step digests the deepest level left.
-- uses: objects
WITH RECURSIVE object_lines AS (
    SELECT bucket, regexp_replace(name, '[^/]*$', '') AS prefix,
           regexp_extract(name, '[^/]*$') || chr(9) || coalesce(md5_hex, '-') || chr(10) AS line,
           len(string_split(name, '/')) - 1 AS depth
    FROM objects),
levels AS (
    SELECT NULL::VARCHAR AS bucket, NULL::VARCHAR AS prefix, 0::BIGINT AS entries, NULL::VARCHAR AS digest,
           max(depth) + 1 AS depth
    FROM object_lines
    UNION ALL
    SELECT bucket, prefix, count(*), md5(string_agg(line, '' ORDER BY line)), depth
    FROM (
        FROM object_lines WHERE depth + 1 IN (SELECT depth FROM levels)
        UNION ALL
        SELECT bucket, regexp_replace(prefix, '[^/]*/$', ''),
               regexp_extract(prefix, '[^/]*/$') || chr(9) || digest || chr(10), depth - 1
        FROM levels WHERE prefix != '')
    GROUP BY bucket, prefix, depth)
SELECT * EXCLUDE (depth) FROM levels WHERE bucket IS NOT NULL
