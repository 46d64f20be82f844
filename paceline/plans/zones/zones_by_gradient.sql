WITH steps AS (
    SELECT *, (lead(good_elevation) OVER (PARTITION BY device_id
           ORDER BY ts, reading_id) - good_elevation)::BIGINT * 360000000 AS rise,
           good_speed * after_us AS run
    FROM placed_readings JOIN lowest_thresholds USING (device_id)
)
SELECT least(15, greatest(-15, rise // run - (rise % run < 0)::INT))::INT AS gradient_pct, count(*) AS steps,
       sum(after_us)::BIGINT AS total_us, coalesce(sum(after_us) FILTER (good_speed > threshold_speed), 0)::BIGINT
           AS red_us,
       avg(good_speed) AS mean_speed, avg(good_power) AS mean_power
FROM steps WHERE after_us BETWEEN 1 AND 30000000 AND good_speed > 0 AND rise IS NOT NULL GROUP BY 1
