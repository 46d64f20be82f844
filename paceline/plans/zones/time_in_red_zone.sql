SELECT device_id, cyclist, threshold_speed, count(*) AS readings,
       count(*) FILTER (speed_km_per_h > threshold_speed) AS red_readings,
       coalesce(sum(after_us) FILTER (speed_km_per_h > threshold_speed), 0)::BIGINT AS red_zone_us
FROM placed_readings JOIN riders USING (device_id) GROUP BY device_id, cyclist, threshold_speed
