WITH RECURSIVE speeds AS (
    SELECT device_id, speed_km_per_h::HUGEINT AS speed FROM (SELECT DISTINCT * FROM readings)
    WHERE device_id IS NOT NULL AND speed_km_per_h > 0
), clipped AS (
    SELECT device_id, 0 AS rounds, count(*) AS n, sum(speed) AS s, sum(speed * speed) AS q, min(speed) AS low,
           max(speed) AS high
    FROM speeds GROUP BY device_id
    UNION ALL
    SELECT device_id, rounds + 1, count(*), sum(speed), sum(speed * speed), min(speed), max(speed)
    FROM clipped JOIN speeds USING (device_id)
    WHERE speed BETWEEN low AND high AND (n * speed - s) * (n * speed - s) <= 9 * (n * q - s * s)
    GROUP BY device_id, rounds, n HAVING count(*) < n
)
SELECT device_id, n AS kept, max(n) OVER (PARTITION BY device_id) - n AS discarded, rounds, s / n AS mean_speed,
       sqrt(n * q - s * s) / n AS stddev_speed, low::INT AS min_speed, high::INT AS max_speed
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id)
