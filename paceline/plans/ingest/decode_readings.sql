SELECT sequence_number, ts, device_id, speed_km_per_h, power_watts, elevation_m
FROM decoded_records WHERE time_text IS NOT NULL AND device_text IS NOT NULL
