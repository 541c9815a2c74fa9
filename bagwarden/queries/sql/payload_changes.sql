-- The events that call for the audit of one bag.
-- uses: unique_events
SELECT event_id, bucket, regexp_extract(name, '(?s)^(.*)/data/', 1) AS bag, event_time, event_type
FROM unique_events
WHERE contains(name, '/data/') AND NOT contains(name, 'manifest-md5sum.txt')
