WITH seen AS (
    SELECT r.*, c.change_type, c.cyclist, c.threshold_speed
    FROM (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL) r
    LEFT JOIN threshold_changes c ON c.device_id = r.device_id AND c.changed_at <= r.ts
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY changed_at DESC, change_id DESC) = 1
), pairs AS (
    SELECT * FROM seen WHERE change_type <> 'remove'
    UNION ALL BY NAME
    SELECT * FROM (SELECT * EXCLUDE (cyclist, threshold_speed) FROM seen WHERE change_type IS NULL)
    JOIN static_threshold_data USING (device_id)
)
SELECT reading_id, ts, device_id, coalesce(p.speed_km_per_h, 0) AS speed_km_per_h,
       coalesce(power_watts, 0) AS power_watts,
       coalesce(elevation_m, 0) AS elevation_m, cyclist, threshold_speed,
       CASE WHEN p.speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone
FROM pairs p
