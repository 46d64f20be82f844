SELECT sequence_number, ts, device_id, coalesce(d.speed_km_per_h, 0) AS speed_km_per_h,
       coalesce(power_watts, 0) AS power_watts,
       coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed,
       CASE WHEN d.speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM decoded_records d JOIN loaded_rows USING (device_id)
WHERE ts IS NOT NULL AND device_id NOT IN (SELECT device_id FROM lowest_thresholds)
QUALIFY row_number() OVER (PARTITION BY device_id, ts
    ORDER BY sequence_number DESC, threshold_speed NULLS LAST, cyclist NULLS LAST) = 1
