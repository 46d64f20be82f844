WITH kept AS (
    SELECT *, row_number() OVER w AS n,
           epoch_us(ts) - epoch_us(lag(ts) OVER w) > 60000000 OR elevation_m < lag(elevation_m) OVER w AS breaks
    FROM placed_readings WHERE good_elevation IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY device_id ORDER BY n) AS stretch FROM kept
), ends AS (
    SELECT device_id, stretch, first(n ORDER BY elevation_m, n DESC) AS first_n,
           first(n ORDER BY elevation_m DESC, n) AS last_n,
           max(elevation_m) - min(elevation_m) AS gain_m
    FROM numbered GROUP BY device_id, stretch HAVING gain_m >= 20
)
SELECT arg_min(reading_id, n) AS first_reading_id, device_id, min(ts) AS started_at, max(ts) AS ended_at, gain_m,
       gain_m / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000, 0) AS metres_per_hour,
       avg(good_power) AS mean_power
FROM numbered JOIN ends USING (device_id, stretch) WHERE n BETWEEN first_n AND last_n
GROUP BY device_id, stretch, gain_m
