SELECT reading_id, cyclist, device_id, ts, speed_km_per_h::BIGINT - lag(speed_km_per_h) OVER w AS speed_change,
       power_watts::BIGINT - lag(power_watts) OVER w AS power_change,
       elevation_m::BIGINT - lag(elevation_m) OVER w AS elevation_change
FROM placed_readings JOIN riders USING (device_id)
WINDOW w AS (PARTITION BY device_id, cyclist ORDER BY ts, reading_id)
