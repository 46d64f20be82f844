SELECT milestone, reading_id, arrived_at AS reached_at,
       milestone || ' records have been loaded to the store.' AS message
FROM (SELECT *, row_number() OVER (ORDER BY arrived_at, reading_id) AS milestone
      FROM (SELECT DISTINCT * FROM readings) JOIN static_threshold_data USING (device_id))
WHERE milestone % 100 = 0
