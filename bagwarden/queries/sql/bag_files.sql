-- uses: payload, discover_bags
SELECT bucket, bag, name, substr(name, length(bag) + 7) AS relative_path, id, size, updated
FROM payload JOIN discover_bags USING (bucket, bag)
