SELECT 'item' AS kind, device_id, ts, speed_km_per_h, power_watts, elevation_m, cyclist, threshold_speed, zone,
       NULL::VARCHAR AS message
FROM (SELECT * FROM classified_records WHERE ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY device_id, ts
          ORDER BY sequence_number DESC, threshold_speed NULLS LAST, cyclist NULLS LAST) = 1)
UNION ALL BY NAME
SELECT 'message' AS kind, message FROM stream_milestones
