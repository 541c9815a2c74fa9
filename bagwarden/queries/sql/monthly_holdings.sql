-- uses: recorded_runs, file_states
WITH months AS (
    SELECT bucket, make_date(2024, m, 1) AS month_start,
           make_timestamptz(2024 + m // 12, m % 12 + 1, 1, 0, 0, 0, 'UTC') AS month_end
    FROM (SELECT bucket, unnest(range(1, 13)) AS m FROM (SELECT DISTINCT bucket FROM recorded_runs)))
SELECT m.bucket, month_start, count(DISTINCT r.bag) AS bags, count(file_name) AS files,
       coalesce(sum(file_size), 0)::BIGINT AS bytes
FROM months m
LEFT JOIN recorded_runs r
    ON r.bucket = m.bucket AND r.fixity_date < month_end AND coalesce(r.next_date, 'infinity') >= month_end
LEFT JOIN file_states s ON s.bucket = r.bucket AND s.bag = r.bag AND s.fixity_date = r.fixity_date
GROUP BY ALL
