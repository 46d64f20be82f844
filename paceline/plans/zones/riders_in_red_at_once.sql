WITH spans AS (
    SELECT ts AS since, ts + to_microseconds(after_us) AS until
    FROM placed_readings JOIN lowest_thresholds USING (device_id)
    WHERE speed_km_per_h > threshold_speed AND after_us BETWEEN 1 AND 300000000
), moments AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS devices
    FROM (SELECT since AS moment, 1 AS step FROM spans UNION ALL SELECT until, -1 FROM spans
          UNION ALL SELECT date_trunc('hour', until), 0 FROM spans)
    GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour, max(devices) AS peak_devices,
       first(moment ORDER BY devices DESC, moment) AS peak_at
FROM moments WHERE devices > 0 GROUP BY 1
