SELECT day, (row_number() OVER (PARTITION BY day ORDER BY red_us DESC, device_id, cyclist NULLS LAST))::INT AS position,
       device_id, cyclist, red_us
FROM (SELECT ts::DATE AS day, device_id, cyclist, sum(after_us)::BIGINT AS red_us
      FROM timely_readings JOIN riders USING (device_id)
      WHERE speed_km_per_h > threshold_speed AND after_us BETWEEN 1 AND 300000000 GROUP BY 1, 2, 3)
QUALIFY position <= 10
