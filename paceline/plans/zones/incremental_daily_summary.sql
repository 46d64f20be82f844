SELECT device_id, ts::DATE AS day, count(*) AS readings,
       count(*) FILTER (speed_km_per_h > threshold_speed) AS red_readings,
       avg(good_speed) AS mean_speed, max(good_speed) AS max_speed, avg(good_power) AS mean_power,
       max(arrived_at) AS last_arrived_at
FROM placed_readings JOIN lowest_thresholds USING (device_id) GROUP BY 1, 2
