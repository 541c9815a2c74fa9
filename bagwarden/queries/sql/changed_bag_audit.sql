-- uses: route_events_strict, unique_events, possible_records
WITH due AS (
    SELECT bucket, bag FROM route_events_strict e JOIN unique_events USING (event_id, bucket)
    WHERE route = 'payload' AND NOT EXISTS (
        FROM file_records r WHERE r.bucket = e.bucket AND r.bag = e.bag AND r.fixity_date >= event_time))
SELECT * FROM possible_records SEMI JOIN due USING (bucket, bag)
