SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
       max(speed_km_per_h) FILTER (speed_km_per_h BETWEEN 0 AND 150) AS max_speed,
       avg(power_watts) FILTER (power_watts BETWEEN 0 AND 2500) AS mean_power
FROM (SELECT *, count(*) FILTER (before_us > 300000000) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS ride
      FROM timely_readings)
GROUP BY device_id, ride
