-- uses: payload_changes
WITH openings AS (
    SELECT bucket, bag, event_time AS burst_start FROM payload_changes
    QUALIFY coalesce(
        event_time > lag(event_time) OVER (PARTITION BY bucket, bag ORDER BY event_time) + INTERVAL 5 MINUTE, true))
SELECT e.bucket, e.bag, burst_start, max(event_time) AS burst_end, count(*) AS events,
       count(*) FILTER (event_type = 'object.finalize') AS uploads
FROM payload_changes e ASOF JOIN openings o ON o.bucket = e.bucket AND o.bag = e.bag AND event_time >= burst_start
GROUP BY ALL
