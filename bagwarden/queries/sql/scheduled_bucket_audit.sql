-- uses: possible_records, discover_bags, failed_bags
SELECT * FROM possible_records
SEMI JOIN discover_bags USING (bucket, bag)
ANTI JOIN failed_bags USING (bucket, bag)
