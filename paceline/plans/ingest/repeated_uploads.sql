WITH contents AS (
    SELECT source, upload_id, uploaded_at, list(line ORDER BY line_no) AS lines
    FROM upload_lines WHERE line <> '' GROUP BY source, upload_id, uploaded_at HAVING count(*) > 1
), paths AS (
    SELECT 'telemetry' AS source, upload_id, object_key FROM telemetry_uploads
    UNION ALL SELECT 'registry', upload_id, object_key FROM registry_uploads
)
SELECT source, upload_id, first_value(upload_id) OVER w AS original_upload_id,
       object_key = first_value(object_key) OVER w AS same_object_key, len(lines) - 1 AS repeated_rows
FROM contents JOIN paths USING (source, upload_id)
WINDOW w AS (PARTITION BY source, lines ORDER BY uploaded_at, upload_id)
QUALIFY row_number() OVER w > 1
