WITH numbered AS (
    SELECT *, count(*) FILTER (before_us > 300000000 OR NOT coalesce(speed_km_per_h > threshold_speed, false))
                  OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS episode
    FROM placed_readings JOIN lowest_thresholds USING (device_id)
), episodes AS (
    SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, device_id, min(ts) AS started_at,
           max(ts) AS last_ts,
           last(CASE WHEN after_us <= 300000000 THEN after_us END ORDER BY ts, reading_id) AS tail_us,
           count(*) AS readings, max(speed_km_per_h) AS peak_speed, threshold_speed
    FROM numbered WHERE speed_km_per_h > threshold_speed GROUP BY device_id, episode, threshold_speed
)
SELECT first_reading_id, device_id, started_at, last_ts + to_microseconds(coalesce(tail_us, 0)) AS ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us, tail_us IS NOT NULL AS recovered,
       readings, peak_speed, threshold_speed
FROM episodes
