SELECT device_id, cyclist, threshold_speed FROM static_threshold_data
UNION ALL
SELECT device_id, cyclist, threshold_speed FROM loaded_rows
