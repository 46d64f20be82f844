WITH numbered AS (
    SELECT *, count(*) FILTER (before_us > 300000000 OR NOT coalesce(speed_km_per_h > threshold_speed, false))
                  OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS run
    FROM timely_readings JOIN lowest_thresholds USING (device_id)
), red AS (
    SELECT *, min(ts) OVER (PARTITION BY device_id, run) AS run_started_at FROM numbered
    WHERE speed_km_per_h > threshold_speed
)
SELECT reading_id, device_id, run_started_at, ts AS alerted_at, speed_km_per_h, threshold_speed
FROM red WHERE ts >= run_started_at + INTERVAL 30 SECOND
QUALIFY row_number() OVER (PARTITION BY device_id, run ORDER BY ts, reading_id) = 1
