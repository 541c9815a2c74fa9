-- uses: unique_events, hex_checksums
SELECT event_id, e.bucket, name, event_time, hex AS uploaded_md5, file_md5sum AS recorded_md5,
       fixity_date AS recorded_at
FROM unique_events e
JOIN hex_checksums ON encoded = attributes['md5Hash']
JOIN file_records r ON r.bucket = e.bucket AND r.file_name = e.name AND r.fixity_date < e.event_time
WHERE event_type = 'object.finalize' AND file_md5sum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fixity_date DESC, file_md5sum DESC) = 1
    AND uploaded_md5 != recorded_md5
