SELECT (row_number() OVER (ORDER BY ts DESC, reading_id DESC, threshold_speed NULLS LAST, cyclist NULLS LAST))::INT
       AS position,
       reading_id, ts, device_id, speed_km_per_h, power_watts, elevation_m, cyclist, threshold_speed,
       CASE WHEN speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM placed_readings JOIN static_threshold_data USING (device_id)
QUALIFY position <= 20
