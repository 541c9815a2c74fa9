-- uses: name_holders
SELECT h.bucket, h.bag, file_name, count(*) + 1 AS holders, h.runs, bool_or(other.runs > h.runs) AS outranked,
       bool_or(other.bucket = h.bucket) AS same_bucket
FROM name_holders h JOIN name_holders other USING (file_name)
WHERE (other.bucket, other.bag) != (h.bucket, h.bag)
GROUP BY ALL
