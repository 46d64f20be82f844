WITH moving AS (
    SELECT device_id, good_speed, sum(after_us) AS held
    FROM placed_readings WHERE good_speed > 0 AND after_us BETWEEN 1 AND 300000000 GROUP BY ALL
), tried AS (
    SELECT device_id, candidate, sum(held) AS moving_us,
           coalesce(sum(held) FILTER (good_speed > candidate), 0) AS red_us
    FROM moving, range(0, 151) candidates(candidate) GROUP BY device_id, candidate
)
SELECT device_id, moving_us::BIGINT AS moving_us, min(candidate)::INT AS suggested_threshold,
       arg_min(red_us, candidate)::BIGINT AS red_us_at_suggested, threshold_speed AS current_threshold
FROM tried LEFT JOIN lowest_thresholds USING (device_id)
WHERE red_us * 10 <= moving_us GROUP BY device_id, moving_us, threshold_speed
