-- Distinct readings that have a device and a time, with spikes nulled in extra columns and the gaps to both sides.
SELECT *,
       CASE WHEN speed_km_per_h BETWEEN 0 AND 150 THEN speed_km_per_h END AS good_speed,
       CASE WHEN power_watts BETWEEN 0 AND 2500 THEN power_watts END AS good_power,
       CASE WHEN elevation_m BETWEEN -500 AND 9000 THEN elevation_m END AS good_elevation,
       epoch_us(ts) - epoch_us(lag(ts) OVER w) AS before_us,
       epoch_us(lead(ts) OVER w) - epoch_us(ts) AS after_us
FROM (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND device_id IS NOT NULL)
WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
