-- What stream_event_audit returns, apart from its run times.
-- uses: possible_records, event_triggered_audit, failed_bags
SELECT * EXCLUDE (fixity_date) FROM possible_records
SEMI JOIN event_triggered_audit USING (bucket, bag)
ANTI JOIN failed_bags USING (bucket, bag)
