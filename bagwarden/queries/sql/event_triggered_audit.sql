-- uses: route_events, unique_events, discover_bags, audit_outcomes
WITH reaches AS (
    SELECT event_id, bucket, bag FROM route_events WHERE bag IS NOT NULL
    UNION ALL
    SELECT event_id, bucket, b.bag FROM route_events JOIN discover_bags b USING (bucket) WHERE route = 'all'),
reached AS (
    SELECT bucket, bag, count(*) AS events, max(event_time) AS last_event_time
    FROM reaches JOIN unique_events USING (event_id, bucket) GROUP BY ALL)
SELECT reached.*, coalesce(status, 'empty') AS status, coalesce(records, 0) AS records,
       coalesce(bytes, 0) AS bytes, TIMESTAMPTZ '2025-01-01 08:00:00+00' AS fixity_date
FROM reached LEFT JOIN audit_outcomes USING (bucket, bag)
