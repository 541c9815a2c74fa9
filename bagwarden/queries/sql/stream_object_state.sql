-- uses: unique_events
SELECT bucket, name, attributes['generation']::BIGINT AS generation, event_type = 'object.finalize' AS is_live,
       CASE WHEN regexp_full_match(attributes['size'], '[0-9]{1,18}') THEN attributes['size']::BIGINT END AS size,
       attributes['md5Hash'] AS md5_hash, event_time
FROM unique_events
WHERE event_type IN ('object.finalize', 'object.archive') AND name IS NOT NULL
  AND regexp_full_match(attributes['generation'], '[0-9]{1,18}')
QUALIFY 1 = row_number() OVER (
    PARTITION BY bucket, name ORDER BY generation DESC, is_live, event_time DESC, event_id DESC)
