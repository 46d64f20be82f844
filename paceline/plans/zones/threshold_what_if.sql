SELECT shift::INT AS shift, count(device_id) AS red_readings,
       coalesce(sum(after_us) FILTER (after_us <= 300000000), 0)::BIGINT AS red_us,
       count(DISTINCT device_id) AS red_devices
FROM range(-10, 11) shifts(shift)
LEFT JOIN (SELECT * FROM placed_readings JOIN lowest_thresholds USING (device_id))
       ON speed_km_per_h::BIGINT - threshold_speed > shift
GROUP BY shift
