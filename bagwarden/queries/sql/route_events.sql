-- uses: unique_events, decode_events, discover_bags
WITH clues AS (
    SELECT e.event_id, e.bucket, payload_state, starts_run,
           if(contains(resource_name, object_path),
              substr(resource_name, instr(resource_name, object_path) + length(object_path)), '') AS rest,
           (SELECT first(b.bag ORDER BY length(b.bag) DESC, b.bag) FROM discover_bags b
            WHERE b.bucket = e.bucket AND contains(e.resource_name, b.bag)) AS contained
    FROM unique_events e JOIN decode_events USING (event_id))
SELECT event_id, bucket,
       CASE WHEN payload_state = 'invalid' THEN 'invalid'
            WHEN NOT starts_run THEN 'ignored'
            WHEN contains(rest, '/data/') THEN 'path'
            WHEN contained IS NOT NULL THEN 'contained'
            ELSE 'all' END AS route,
       CASE route WHEN 'path' THEN regexp_extract(rest, '(?s)^(.*)/data/', 1)
                  WHEN 'contained' THEN contained END AS bag
FROM clues
