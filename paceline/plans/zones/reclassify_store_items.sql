WITH current AS (
    SELECT device_id, min(threshold_speed) AS new_threshold FROM merge_threshold_changes GROUP BY device_id
)
SELECT device_id, ts, speed_km_per_h, threshold_speed AS old_threshold, new_threshold,
       CASE WHEN speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS old_zone,
       CASE WHEN speed_km_per_h > new_threshold THEN 'Red zone' ELSE 'Safe zone' END AS new_zone
FROM store_items JOIN current USING (device_id) WHERE threshold_speed IS DISTINCT FROM new_threshold
