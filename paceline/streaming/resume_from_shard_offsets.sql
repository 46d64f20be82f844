SELECT c.* FROM classified_records c LEFT JOIN shard_offsets USING (shard_id)
WHERE ts IS NOT NULL AND coalesce(sequence_number > last_sequence_number, true)
