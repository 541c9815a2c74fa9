-- uses: unique_events, discover_bags_strict
WITH clues AS (
    SELECT *, nullif(regexp_extract(name, '(?s)^(.+?)/data/', 1), '') AS own_bag,
           (SELECT max(b.bag) FROM discover_bags_strict b
            WHERE b.bucket = e.bucket AND starts_with(e.name, b.bag || '/')) AS surrounding_bag
    FROM unique_events e)
SELECT event_id, bucket, name AS object_name,
       CASE WHEN event_type = 'topic.publish' THEN 'ping'
            WHEN own_bag IS NOT NULL THEN 'payload'
            WHEN ends_with(name, '/manifest-md5sum.txt') THEN 'manifest'
            WHEN surrounding_bag IS NOT NULL THEN 'tag'
            ELSE 'outside' END AS route,
       CASE route WHEN 'payload' THEN own_bag WHEN 'tag' THEN surrounding_bag END AS bag
FROM clues
