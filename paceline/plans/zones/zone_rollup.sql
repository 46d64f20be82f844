WITH periods AS (
    SELECT device_id, speed_km_per_h > threshold_speed AS red, unnest(['hour', 'day', 'week', 'all']) AS level,
           unnest([date_trunc('hour', ts), date_trunc('day', ts), date_trunc('week', ts), NULL]::TIMESTAMP[])
               AS period_start
    FROM placed_readings JOIN lowest_thresholds USING (device_id)
)
SELECT level, period_start, count(*) AS readings, count(*) FILTER (red) AS red_readings,
       count(*) FILTER (red) / count(*) AS red_share, count(DISTINCT device_id) AS devices,
       count(DISTINCT device_id) FILTER (red) AS red_devices
FROM periods GROUP BY level, period_start
