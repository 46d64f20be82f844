SELECT * EXCLUDE (shard_id) FROM classified_records
