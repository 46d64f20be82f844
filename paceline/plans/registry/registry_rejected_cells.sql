SELECT DISTINCT upload_id, 1::BIGINT AS line_no, name AS column_name, 'missing_header' AS reason, NULL::VARCHAR AS cell
FROM registry_rows, (VALUES ('Device ID'), ('Cyclist'), ('Threshold Speed')) required(name)
WHERE NOT list_contains(header, name)
UNION ALL
SELECT upload_id, line_no, 'Device ID', 'invalid_number', device_text
FROM registry_rows WHERE device_text IS NOT NULL AND device_id IS NULL
UNION ALL
SELECT upload_id, line_no, 'Threshold Speed', 'invalid_number', threshold_text
FROM registry_rows WHERE threshold_text IS NOT NULL AND threshold_speed IS NULL
