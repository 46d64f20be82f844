WITH smoothed AS (
    SELECT *, max(ts) FILTER (before_us IS NULL OR before_us > 300000000)
                  OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS started_at,
           avg(good_power) OVER (PARTITION BY device_id ORDER BY epoch_us(ts)
                                 RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS trailing_power
    FROM placed_readings
)
SELECT device_id, started_at, count(*) AS readings, avg(good_power) AS mean_power,
       pow(avg(pow(trailing_power, 4)), 0.25) AS weighted_power, weighted_power / nullif(mean_power, 0) AS variability
FROM smoothed WHERE good_power IS NOT NULL GROUP BY device_id, started_at
