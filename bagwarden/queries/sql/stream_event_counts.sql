SELECT bucket, event_type, date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (contains(resource_name, 'manifest-md5sum.txt')) AS manifest_events
FROM object_events
GROUP BY ALL
