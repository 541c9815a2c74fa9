-- The least-squares slope, as the weighted mean of the slopes between all pairs of months.
-- uses: monthly_holdings
WITH points AS (SELECT bucket, month(month_start) AS x, bytes::HUGEINT AS y FROM monthly_holdings WHERE bags > 0),
lines AS (
    SELECT bucket, count(DISTINCT p.x) AS months_used,
           sum((p.x - q.x) * (p.y - q.y))::DOUBLE / sum((p.x - q.x) * (p.x - q.x)) AS bytes_per_month,
           (sum(p.x) FILTER (p.x = q.x))::DOUBLE / months_used AS mean_x,
           (sum(p.y) FILTER (p.x = q.x))::DOUBLE / months_used AS mean_y
    FROM points p JOIN points q USING (bucket)
    GROUP BY bucket
    HAVING months_used >= 3)
SELECT bucket, make_date(2025, m - 12, 1) AS month_start, months_used, bytes_per_month,
       greatest(mean_y + bytes_per_month * (m - mean_x), 0) AS forecast_bytes
FROM (SELECT *, unnest(range(13, 19)) AS m FROM lines)
