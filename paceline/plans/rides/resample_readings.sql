WITH fresh AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, ts) + to_seconds(10 * ahead) AS grid_ts
    FROM placed_readings, range(4) steps(ahead)
)
SELECT device_id, grid_ts,
       last(speed_km_per_h ORDER BY ts, reading_id) FILTER (speed_km_per_h IS NOT NULL) AS speed_km_per_h,
       last(power_watts ORDER BY ts, reading_id) FILTER (power_watts IS NOT NULL) AS power_watts,
       last(elevation_m ORDER BY ts, reading_id) FILTER (elevation_m IS NOT NULL) AS elevation_m,
       epoch_us(grid_ts) - epoch_us(max(ts)) AS age_us
FROM fresh WHERE ts <= grid_ts AND ts > grid_ts - INTERVAL 30 SECOND GROUP BY device_id, grid_ts
