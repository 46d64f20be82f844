WITH put AS (
    SELECT * EXCLUDE (sequence_number, shard_id) FROM classified_records WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, ts
        ORDER BY sequence_number DESC, threshold_speed NULLS LAST, cyclist NULLS LAST) = 1
)
SELECT * FROM put
UNION ALL BY NAME
SELECT *, CASE WHEN speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM store_items ANTI JOIN put USING (device_id, ts)
