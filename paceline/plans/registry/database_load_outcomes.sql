-- The outcome of each upload in a table that refuses nulls. The words in which a database refuses are left out.
WITH nulls AS (SELECT upload_id, bool_or(device_id IS NULL OR threshold_speed IS NULL) AS refused
               FROM loaded_rows GROUP BY upload_id)
SELECT upload_id, CASE WHEN s.status_code = 500 THEN 'invalid' WHEN refused THEN 'refused' ELSE 'loaded' END AS outcome,
       CASE WHEN refused THEN 500 ELSE s.status_code END AS status_code,
       CASE WHEN refused THEN 'Error inserting data: ' ELSE s.body END AS body,
       CASE WHEN refused THEN 0 ELSE rows_inserted END AS rows_stored
FROM load_registry_status s LEFT JOIN nulls USING (upload_id)
