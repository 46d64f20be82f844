WITH steps AS (
    SELECT *, max(ts) FILTER (before_us IS NULL OR before_us > 300000000) OVER w AS started_at,
           CASE WHEN after_us <= 300000000 THEN coalesce(good_speed * after_us, 0) ELSE 0 END AS step
    FROM placed_readings WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
), ridden AS (
    SELECT *, (sum(step) OVER (PARTITION BY device_id, started_at ORDER BY ts, reading_id) - step)::BIGINT AS so_far
    FROM steps
), passings AS (
    SELECT device_id, started_at, km,
           epoch_us(ts) - epoch_us(started_at) + ceil((km * 3600000000 - so_far) / good_speed)::BIGINT AS elapsed_us
    FROM ridden, generate_series(so_far // 3600000000 + 1, (so_far + step) // 3600000000) AS marks(km)
)
SELECT *, elapsed_us - lag(elapsed_us, 1, 0) OVER (PARTITION BY device_id, started_at ORDER BY km) AS split_us
FROM passings
