SELECT reading_id, device_id, ts, count(*) OVER w AS window_readings, avg(good_speed) OVER w AS mean_speed,
       avg(good_power) OVER w AS mean_power
FROM placed_readings
WINDOW w AS (PARTITION BY device_id ORDER BY epoch_us(ts) RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW)
