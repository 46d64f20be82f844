-- Distinct readings that arrived within ten minutes of their time, with the gaps to both sides.
SELECT *,
       epoch_us(ts) - epoch_us(lag(ts) OVER w) AS before_us,
       epoch_us(lead(ts) OVER w) - epoch_us(ts) AS after_us
FROM (SELECT DISTINCT * FROM readings
      WHERE device_id IS NOT NULL AND abs(epoch_us(arrived_at) - epoch_us(ts)) <= 600000000)
WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
