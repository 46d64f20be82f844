-- Each pair of a device and a cyclist with its lowest threshold.
SELECT device_id, cyclist, min(threshold_speed) AS threshold_speed
FROM static_threshold_data WHERE device_id IS NOT NULL GROUP BY device_id, cyclist
