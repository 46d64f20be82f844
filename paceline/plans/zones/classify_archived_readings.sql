SELECT reading_id, ts, device_id, coalesce(r.speed_km_per_h, 0) AS speed_km_per_h,
       coalesce(power_watts, 0) AS power_watts,
       coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed,
       CASE WHEN r.speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM (SELECT DISTINCT * FROM readings) r JOIN static_threshold_data USING (device_id)
