SELECT device_id, * EXCLUDE (device_id, shard_id) FROM classified_records WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, sequence_number DESC, threshold_speed NULLS LAST,
    cyclist NULLS LAST) = 1
