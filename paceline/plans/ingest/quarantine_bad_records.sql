SELECT * FROM (
    SELECT sequence_number, shard_id, arrived_at,
           CASE WHEN NOT readable THEN 'unreadable' WHEN time_text IS NULL THEN 'missing_timestamp'
                WHEN device_text IS NULL THEN 'missing_device' WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN device_id IS NULL THEN 'bad_device'
                WHEN device_id NOT IN (SELECT device_id FROM lowest_thresholds) THEN 'unregistered_device' END
                    AS reason,
           payload
    FROM decoded_records
) WHERE reason IS NOT NULL
