SELECT ts, device_id, coalesce(d.speed_km_per_h, 0) AS speed_km_per_h, coalesce(power_watts, 0) AS power_watts,
       coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed, change_id, changed_at, change_type,
       CASE WHEN d.speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM decoded_records d JOIN last_changes USING (device_id)
WHERE ts IS NOT NULL AND change_type <> 'remove'
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY sequence_number DESC) = 1
