-- The telemetry rows that are not all blank, numbered and stamped.
SELECT *, uploaded_at + to_seconds(3 * row_no) AS ts
FROM (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS row_no
      FROM telemetry_rows WHERE device_key IS NOT NULL)
