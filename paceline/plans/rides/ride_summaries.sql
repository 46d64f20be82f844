WITH numbered AS (
    SELECT *, count(*) FILTER (before_us > 300000000) OVER w AS ride,
           lead(good_elevation) OVER w - good_elevation AS rise,
           after_us <= 300000000 AS is_step
    FROM placed_readings WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
)
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS readings,
       coalesce(sum(good_speed * after_us) FILTER (is_step), 0)::DOUBLE / 3600000000 AS distance_km,
       coalesce(sum(good_power * after_us) FILTER (is_step), 0)::DOUBLE / 1000000000 AS work_kj,
       coalesce(sum(rise) FILTER (is_step AND rise > 0), 0)::BIGINT AS ascent_m, max(good_speed) AS max_speed
FROM numbered GROUP BY device_id, ride
