SELECT device_id, time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(30 * back) AS window_start, count(*) AS readings,
       avg(power_watts) AS mean_power, max(power_watts) AS max_power
FROM timely_readings, range(4) steps(back) WHERE power_watts BETWEEN 0 AND 2500 GROUP BY 1, 2
