SELECT device_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS readings,
       count(*) FILTER (speed_km_per_h > threshold_speed) AS red_readings, avg(speed_km_per_h) AS mean_speed,
       max(speed_km_per_h) AS max_speed
FROM timely_readings JOIN lowest_thresholds USING (device_id) GROUP BY 1, 2
