-- uses: payload_changes
SELECT event_id, bucket, bag, event_time, event_time + INTERVAL 1 HOUR AS deadline
FROM payload_changes e
WHERE NOT EXISTS (
    FROM run_log r
    WHERE r.bucket = e.bucket AND r.bag = e.bag
      AND r.fixity_date BETWEEN e.event_time AND e.event_time + INTERVAL 1 HOUR)
