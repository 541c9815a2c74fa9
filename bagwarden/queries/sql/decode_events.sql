-- uses: unique_events
WITH texts AS (
    SELECT *, CASE WHEN length(data) % 4 = 0 AND regexp_full_match(data, '([A-Za-z0-9+/]+={0,2})?')
                   THEN try(decode(from_base64(data))) END AS payload
    FROM unique_events)
SELECT event_id, bucket, event_time, payload,
       CASE WHEN data IS NULL THEN if(cardinality(attributes) > 0, 'filled', 'empty')
            WHEN payload IS NULL OR NOT json_valid(payload) THEN 'invalid'
            -- DuckDB accepts trailing commas, NaN and Infinity; strict JSON doesn't.
            WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN 'invalid'
            WHEN regexp_full_match(payload, '\s*\{\s*\}\s*') THEN 'empty'
            ELSE 'filled' END AS payload_state,
       contains(resource_name, 'manifest-md5sum.txt') AS is_manifest,
       payload_state = 'empty' OR (payload_state = 'filled' AND NOT is_manifest) AS starts_run
FROM texts
