SELECT date_trunc('hour', arrived_at) AS hour, count(DISTINCT sequence_number) AS records,
       count(DISTINCT sequence_number) FILTER (readable) AS readable,
       count(DISTINCT sequence_number) FILTER (ts IS NOT NULL AND d.device_id IS NOT NULL) AS keyed,
       count(DISTINCT sequence_number) FILTER (s.device_id IS NOT NULL) AS registered,
       count(s.device_id) AS rows_written, count(*) FILTER (speed_km_per_h > threshold_speed) AS red_rows
FROM decoded_records d LEFT JOIN static_threshold_data s ON s.device_id = d.device_id AND ts IS NOT NULL
GROUP BY 1
