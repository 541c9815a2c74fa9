-- uses: objects
SELECT DISTINCT bucket, regexp_replace(stop, '/data/$', '') AS bag, NOT ends_with(stop, '/data/') AS pseudo
FROM objects
WHERE stop IS NOT NULL
