WITH covering AS (
    SELECT device_id, ts, epoch_us(ts) AS since, epoch_us(ts) + after_us AS until, good_power
    FROM placed_readings WHERE good_power IS NOT NULL AND after_us BETWEEN 1 AND 30000000
), starts AS (
    SELECT device_id, ts, duration_s, since, since + duration_s * 1000000 AS until,
           unnest(range(since // 60000000, (since + duration_s * 1000000) // 60000000 + 1)) AS minute
    FROM covering, (VALUES (10), (60), (300)) durations(duration_s)
), efforts AS (
    SELECT s.device_id, s.ts, duration_s, sum(good_power * (least(c.until, s.until) - c.since)) AS work
    FROM starts s JOIN covering c
      ON c.device_id = s.device_id AND c.since // 60000000 = s.minute AND c.since >= s.since AND c.since < s.until
    GROUP BY s.device_id, s.ts, duration_s HAVING sum(least(c.until, s.until) - c.since) = duration_s * 1000000
)
SELECT device_id, duration_s, max(work)::DOUBLE / 1000000 / duration_s AS best_watts,
       first(ts ORDER BY work DESC, ts) AS started_at
FROM efforts GROUP BY device_id, duration_s
