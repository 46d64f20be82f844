WITH entrants AS (
    SELECT DISTINCT race_id, race_name, starts_at, closes_at, distance_km::BIGINT * 3600000000 AS course, device_id
    FROM race_entries JOIN races USING (race_id) WHERE device_id IS NOT NULL
), timed AS (
    SELECT race_id, device_id, course, ts, reading_id, good_speed, epoch_us(ts) - epoch_us(starts_at) AS since,
           epoch_us(lead(ts) OVER (PARTITION BY race_id, device_id ORDER BY ts, reading_id)) - epoch_us(ts) AS gap
    FROM entrants JOIN placed_readings USING (device_id) WHERE ts BETWEEN starts_at AND closes_at
), ridden AS (
    SELECT *, sum(step) OVER (PARTITION BY race_id, device_id ORDER BY ts, reading_id)::BIGINT AS so_far
    FROM (SELECT *, CASE WHEN gap <= 300000000 THEN coalesce(good_speed * gap, 0) ELSE 0 END AS step FROM timed)
), results AS (
    SELECT race_id, device_id, greatest(least(max(so_far), any_value(course)), 0) AS covered,
           min(since + (course - so_far + step + good_speed - 1) // nullif(good_speed, 0))
               FILTER (so_far >= course AND so_far - step < course) AS elapsed_us
    FROM ridden GROUP BY race_id, device_id
)
SELECT race_id, race_name, device_id,
       CASE WHEN elapsed_us IS NOT NULL THEN 'finished' WHEN covered > 0 THEN 'did not finish' ELSE 'did not start' END
           AS status,
       CASE WHEN covered > 0 THEN row_number() OVER (PARTITION BY race_id
           ORDER BY elapsed_us NULLS LAST, covered DESC NULLS LAST, device_id) END AS position,
       coalesce(covered, 0) / 3600000000 AS ridden_km, elapsed_us,
       elapsed_us - min(elapsed_us) OVER (PARTITION BY race_id) AS behind_us
FROM entrants LEFT JOIN results USING (race_id, device_id)
