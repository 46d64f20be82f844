WITH conflicts AS (
    SELECT device_id, count(*) AS registry_rows, count(DISTINCT [cyclist]) AS cyclists,
           count(DISTINCT [threshold_speed]) AS thresholds
    FROM static_threshold_data WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) > 1
), verdicts AS (
    SELECT device_id, reading_id, count(DISTINCT coalesce(speed_km_per_h > threshold_speed, false)) AS zones
    FROM readings JOIN static_threshold_data USING (device_id) GROUP BY device_id, reading_id
)
SELECT device_id, registry_rows, cyclists, thresholds, count(reading_id) AS readings,
       count(reading_id) * (registry_rows - 1) AS extra_rows, count(*) FILTER (zones = 2) AS disputed_readings
FROM conflicts LEFT JOIN verdicts USING (device_id) GROUP BY device_id, registry_rows, cyclists, thresholds
