SELECT sequence_number, shard_id, partition_key, arrived_at, payload FROM stream_records
QUALIFY coalesce(lag(arrived_at) OVER (PARTITION BY partition_key, payload ORDER BY arrived_at, sequence_number)
                 < arrived_at - INTERVAL 1 HOUR, true)
