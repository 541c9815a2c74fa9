-- uses: unique_events
WITH changes AS (
    SELECT id, bucket, name, 'object.finalize' AS event_type, updated AS happened_at FROM bucket_objects
    UNION SELECT id, bucket, name, 'object.finalize', updated FROM archived_objects
    UNION SELECT id, bucket, name, 'object.archive', archived_at FROM archived_objects),
heard AS (
    SELECT event_id, bucket, name, event_type,
           nullif(regexp_extract(attributes['generation'], '^[0-9]{1,18}$'), '')::BIGINT AS generation
    FROM unique_events)
SELECT c.*, if(count(event_id) > count(generation), 'unconfirmed', 'lost') AS verdict
FROM changes c JOIN archive_buckets USING (bucket) LEFT JOIN heard USING (bucket, name, event_type)
WHERE change_triggers AND happened_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
GROUP BY ALL
HAVING count(*) FILTER (generation = nullif(regexp_extract(id, '(^|/)([0-9]{1,18})$', 2), '')::BIGINT) = 0
