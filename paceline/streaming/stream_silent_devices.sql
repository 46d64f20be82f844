SELECT reading_id, device_id, ts AS last_seen_at, speed_km_per_h, ts + to_microseconds(after_us) AS resumed_at
FROM timely_readings WHERE speed_km_per_h >= 15 AND coalesce(after_us > 120000000, true)
