WITH kept AS (
    SELECT *, lag(good_speed) OVER w AS speed_before, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap,
           min(ts) FILTER (good_speed >= 10) OVER (PARTITION BY device_id ORDER BY epoch_us(ts)
                                                   RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING) AS rode_on_at
    FROM placed_readings WHERE good_speed IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
)
SELECT reading_id, device_id, ts, speed_before, good_speed AS speed_after,
       coalesce(speed_before > threshold_speed, false) AS was_red, rode_on_at
FROM kept LEFT JOIN lowest_thresholds USING (device_id)
WHERE gap BETWEEN 1 AND 5000000 AND speed_before - good_speed >= 20
