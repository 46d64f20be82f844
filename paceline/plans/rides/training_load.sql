WITH worked AS (
    SELECT device_id, ts::DATE AS day,
           coalesce(sum(good_power * after_us) FILTER (after_us <= 300000000), 0)::DOUBLE / 1000000000 AS work_kj
    FROM placed_readings GROUP BY 1, 2
), calendar AS (
    SELECT device_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM worked
    GROUP BY device_id
)
SELECT c.device_id, c.day, coalesce(max(work_kj) FILTER (w.day = c.day), 0) AS work_kj,
       sum(work_kj / 42 * pow(41 / 42, c.day - w.day)) AS fitness,
       sum(work_kj / 7 * pow(6 / 7, c.day - w.day)) AS fatigue
FROM calendar c JOIN worked w ON w.device_id = c.device_id AND w.day <= c.day GROUP BY c.device_id, c.day
