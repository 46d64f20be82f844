SELECT reading_id, '{' || concat_ws(',',
           '"timestamp":"' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z"', '"device_id":' || device_id,
           '"speed_km_per_h":' || speed_km_per_h, '"power_watts":' || power_watts, '"elevation_m":' || elevation_m,
           '"cyclist":' || to_json(cyclist)::VARCHAR, '"threshold_speed":' || threshold_speed,
           '"Zone":"' || zone || '"') || '}' AS item
FROM classify_archived_readings
