SELECT upload_id, object_key, count(device_key) AS published, count(line_no) - count(device_key) AS skipped,
       'Total records added: ' || count(device_key) || '.' AS message
FROM telemetry_uploads LEFT JOIN telemetry_rows USING (upload_id) GROUP BY upload_id, object_key
