WITH steps AS (
    SELECT sequence_number, cyclist, device_id, ts,
           speed_km_per_h::BIGINT - lag(speed_km_per_h) OVER w AS speed_change,
           power_watts::BIGINT - lag(power_watts) OVER w AS power_change,
           elevation_m::BIGINT - lag(elevation_m) OVER w AS elevation_change,
           CASE WHEN lag(speed_km_per_h) OVER w > threshold_speed THEN epoch_us(ts) - epoch_us(lag(ts) OVER w)
               ELSE 0 END AS red_us
    FROM decoded_records JOIN riders USING (device_id) WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id, cyclist ORDER BY ts, sequence_number)
), complete AS (
    SELECT *, sum(red_us) OVER (PARTITION BY device_id, cyclist ORDER BY ts, sequence_number)::BIGINT AS red_zone_us
    FROM steps
)
SELECT c.sequence_number, c.cyclist, c.device_id, c.ts, if(live.ts IS NULL, 'added', 'corrected') AS action,
       c.speed_change, c.power_change, c.elevation_change, c.red_zone_us
FROM complete c LEFT JOIN stream_rider_metrics live
    ON c.sequence_number = live.sequence_number AND c.cyclist IS NOT DISTINCT FROM live.cyclist
WHERE (c.speed_change, c.power_change, c.elevation_change, c.red_zone_us)
    IS DISTINCT FROM (live.speed_change, live.power_change, live.elevation_change, live.red_zone_us)
