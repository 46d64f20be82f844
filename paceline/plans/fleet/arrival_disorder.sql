WITH measured AS (
    SELECT device_id, epoch_us(arrived_at) - epoch_us(ts) AS delay,
           epoch_us(max(ts) OVER (PARTITION BY device_id ORDER BY arrived_at, reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) AS step_back
    FROM placed_readings
)
SELECT device_id, count(*) AS readings, count(*) FILTER (delay > 600000000) AS late,
       count(*) FILTER (delay < 0) AS early,
       max(delay) AS max_delay_us, count(*) FILTER (step_back > 0) AS out_of_order,
       greatest(max(step_back), 0) AS max_step_back_us
FROM measured GROUP BY device_id
