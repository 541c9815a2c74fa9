-- uses: objects
SELECT bucket, true_bag AS bag, count(*) AS files, sum(size)::BIGINT AS bytes, max(updated) AS last_updated
FROM objects
WHERE true_bag IS NOT NULL
GROUP BY ALL
