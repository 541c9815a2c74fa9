-- uses: payload_changes, known_runs
SELECT *, epoch_us(next_run) - epoch_us(event_time) AS lag_micros
FROM (
    SELECT event_id, bucket, bag, event_time,
           (SELECT min(fixity_date) FROM known_runs r
            WHERE r.bucket = e.bucket AND r.bag = e.bag AND r.fixity_date >= e.event_time) AS next_run
    FROM payload_changes e)
