-- Each decoded record with a raw time, paired with every threshold row of its device, labelled and zero-filled.
SELECT sequence_number, shard_id, ts, device_id, coalesce(d.speed_km_per_h, 0) AS speed_km_per_h,
       coalesce(power_watts, 0) AS power_watts, coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed,
       CASE WHEN d.speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM decoded_records d JOIN static_threshold_data USING (device_id)
WHERE time_text IS NOT NULL
