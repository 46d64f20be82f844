WITH steps AS (
    SELECT sequence_number, cyclist, device_id, ts,
           CASE WHEN speed_km_per_h > threshold_speed THEN 'Red zone' ELSE 'Safe zone' END AS zone,
           speed_km_per_h::BIGINT - lag(speed_km_per_h) OVER w AS speed_change,
           power_watts::BIGINT - lag(power_watts) OVER w AS power_change,
           elevation_m::BIGINT - lag(elevation_m) OVER w AS elevation_change,
           CASE WHEN lag(speed_km_per_h) OVER w > threshold_speed THEN epoch_us(ts) - epoch_us(lag(ts) OVER w)
               ELSE 0 END AS red_us
    FROM decoded_records JOIN riders USING (device_id)
    WHERE abs(epoch_us(arrived_at) - epoch_us(ts)) <= 600000000
    WINDOW w AS (PARTITION BY device_id, cyclist ORDER BY ts, sequence_number)
)
SELECT * EXCLUDE (red_us), sum(red_us) OVER (PARTITION BY device_id, cyclist ORDER BY ts, sequence_number)::BIGINT
       AS red_zone_us
FROM steps
